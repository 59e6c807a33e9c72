SELECT avg(s.cost / nullif(l.square, 0)) AS mean_unit_price
FROM deals s
JOIN listings l ON l.id = s.object_id
JOIN lookups t ON t.id = l.type_id AND t.kind = 'type' AND t.name = 'Квартира'
WHERE s.date > DATE '2017-10-20' AND s.date < DATE '2017-10-25'
