SELECT d.name AS district, max(s.cost / l.square) AS max_own_sale,
       max((SELECT max(cost) FROM deals) / l.square) AS max_any_sale
FROM listings l
JOIN lookups d ON d.id = l.district_id AND d.kind = 'district' AND d.name IS NOT NULL
JOIN lookups t ON t.id = l.type_id AND t.kind = 'type' AND t.name = 'Квартира'
LEFT JOIN deals s ON s.object_id = l.id
WHERE l.square > 0
GROUP BY d.name
