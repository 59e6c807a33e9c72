SELECT s.id AS deal_id, l.address
FROM deals s
JOIN listings l ON l.id = s.object_id
JOIN lookups t ON t.id = l.type_id AND t.kind = 'type' AND t.name = 'Квартира'
WHERE date_diff('month', l.date, s.date) - (day(s.date) < day(l.date))::INTEGER BETWEEN 1 AND 4
