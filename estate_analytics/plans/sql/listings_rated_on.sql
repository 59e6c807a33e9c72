SELECT DISTINCT l.address, d.name AS district, t.name AS type_name
FROM listings l
JOIN lookups d ON d.id = l.district_id AND d.kind = 'district'
JOIN lookups t ON t.id = l.type_id AND t.kind = 'type'
JOIN ratings g ON g.object_id = l.id
JOIN lookups c ON c.id = g.parameter_id AND c.kind = 'criterion' AND c.name = 'условия для детей'
WHERE l.rooms = 2
