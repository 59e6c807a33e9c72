SELECT d.name AS district, count(*) AS deal_count
FROM deals s
JOIN listings l ON l.id = s.object_id
JOIN lookups d ON d.id = l.district_id AND d.kind = 'district'
GROUP BY ALL
HAVING deal_count > 5
