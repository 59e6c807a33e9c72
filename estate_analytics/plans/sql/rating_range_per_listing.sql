SELECT g.object_id, d.name AS district, l.address, c.name AS criterion,
       max(g.rate) AS max_rate, min(g.rate) AS min_rate
FROM ratings g
JOIN listings l ON l.id = g.object_id
JOIN lookups d ON d.id = l.district_id AND d.kind = 'district'
JOIN lookups c ON c.id = g.parameter_id AND c.kind = 'criterion'
GROUP BY ALL
ORDER BY object_id, criterion NULLS LAST
