SELECT m.name AS material, round(avg(l.cost)::VARCHAR::DECIMAL(38, 9), 2)::DOUBLE AS mean_price
FROM listings l
JOIN lookups m ON m.id = l.material_id AND m.kind = 'material'
WHERE l.floor = 2
GROUP BY ALL
