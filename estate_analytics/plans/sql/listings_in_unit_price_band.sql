SELECT l.id, l.address, d.name AS district, l.rooms
FROM listings l
JOIN lookups d ON d.id = l.district_id AND d.kind = 'district'
JOIN lookups t ON t.id = l.type_id AND t.kind = 'type' AND t.name = 'Квартира'
WHERE l.cost / nullif(l.square, 0) BETWEEN 100000 AND 500000
