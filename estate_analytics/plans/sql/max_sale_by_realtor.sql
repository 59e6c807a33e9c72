SELECT r.s_name, max(s.cost) AS max_price
FROM deals s
JOIN realtors r ON r.id = s.realtor_id AND r.s_name IS NOT NULL
GROUP BY ALL
