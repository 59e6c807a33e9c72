SELECT r.s_name, r.f_name, r.t_name, year(s.date)::INTEGER AS year, count(*) AS deal_count
FROM deals s
JOIN realtors r ON r.id = s.realtor_id
WHERE r.s_name IS NOT NULL AND r.f_name IS NOT NULL AND r.t_name IS NOT NULL
GROUP BY ALL
HAVING deal_count > 2
