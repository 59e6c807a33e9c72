SELECT t.name AS type_name, avg(l.cost) AS mean_price
FROM listings l
JOIN lookups t ON t.id = l.type_id AND t.kind = 'type'
WHERE l.square > 30 AND l.square < 50
GROUP BY ALL
