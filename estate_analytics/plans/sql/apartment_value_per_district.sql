SELECT d.name AS district, sum(l.cost) AS total_price
FROM listings l
JOIN lookups d ON d.id = l.district_id AND d.kind = 'district'
JOIN lookups t ON t.id = l.type_id AND t.kind = 'type' AND t.name = 'Апартаменты'
GROUP BY ALL
