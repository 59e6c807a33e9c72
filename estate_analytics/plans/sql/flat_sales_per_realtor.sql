SELECT s.realtor_id, r.f_name, count(*) AS deal_count
FROM deals s
JOIN realtors r ON r.id = s.realtor_id
JOIN listings l ON l.id = s.object_id
JOIN lookups t ON t.id = l.type_id AND t.kind = 'type' AND t.name = 'Квартира'
GROUP BY ALL
