SELECT d.name AS district, avg(g.rate) AS mean_rate
FROM ratings g
JOIN listings l ON l.id = g.object_id
JOIN lookups d ON d.id = l.district_id AND d.kind = 'district'
GROUP BY ALL
