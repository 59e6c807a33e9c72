SELECT avg(g.rate) AS mean_rate
FROM ratings g
JOIN lookups c ON c.id = g.parameter_id AND c.kind = 'criterion' AND c.name = 'условия для детей'
JOIN listings l ON l.id = g.object_id
JOIN lookups t ON t.id = l.type_id AND t.kind = 'type' AND t.name = 'Квартира'
