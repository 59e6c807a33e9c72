SELECT r.s_name, 0.03 * sum(s.cost) + 15000 AS pay
FROM realtors r
LEFT JOIN deals s ON s.realtor_id = r.id AND s.date BETWEEN DATE '2017-01-10' AND DATE '2018-02-10'
WHERE r.s_name IS NOT NULL
GROUP BY ALL
