SELECT r.s_name, r.f_name, r.t_name, count(*) AS deal_count
FROM deals s
JOIN realtors r ON r.id = s.realtor_id
GROUP BY ALL
HAVING deal_count < 120
