SELECT r.f_name, count(*) AS deal_count
FROM deals s
JOIN listings l ON l.id = s.object_id
JOIN realtors r ON r.id = s.realtor_id AND r.f_name IS NOT NULL
GROUP BY ALL
