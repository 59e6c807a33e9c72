SELECT g.object_id, c.name AS criterion, avg(g.rate) AS mean_rate
FROM ratings g
JOIN listings l ON l.id = g.object_id
JOIN lookups c ON c.id = g.parameter_id AND c.kind = 'criterion'
GROUP BY ALL
ORDER BY object_id
