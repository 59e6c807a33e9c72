SELECT s.realtor_id, r.s_name, r.f_name, r.t_name, 0.15 * sum(s.cost) AS premium
FROM deals s
JOIN realtors r ON r.id = s.realtor_id
WHERE s.date BETWEEN DATE '2019-05-01' AND DATE '2019-05-31'
GROUP BY ALL
HAVING premium > 40000
