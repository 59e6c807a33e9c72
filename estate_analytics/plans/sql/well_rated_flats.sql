SELECT d.name AS district, l.address, avg(g.rate) AS mean_rate
FROM ratings g
JOIN listings l ON l.id = g.object_id
JOIN lookups d ON d.id = l.district_id AND d.kind = 'district'
JOIN lookups t ON t.id = l.type_id AND t.kind = 'type' AND t.name = 'Квартира'
GROUP BY ALL
HAVING mean_rate > 3.5
