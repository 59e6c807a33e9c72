SELECT DISTINCT l.address, l.floor, l.rooms
FROM deals s
JOIN realtors r ON r.id = s.realtor_id AND r.s_name = 'Вельмиров'
JOIN listings l ON l.id = s.object_id
JOIN lookups t ON t.id = l.type_id AND t.kind = 'type' AND t.name = 'Квартира'
WHERE s.cost > 2000000
