SELECT s.id AS deal_id, s.object_id, l.address, l.cost - s.cost AS gap
FROM deals s
JOIN listings l ON l.id = s.object_id
JOIN lookups t ON t.id = l.type_id AND t.kind = 'type' AND t.name = 'Квартира'
QUALIFY gap = max(gap) OVER ()
