SELECT avg(cost) AS mean_price
FROM listings
WHERE rooms = 2
  AND type_id IN (SELECT id FROM lookups WHERE kind = 'type' AND name = 'Квартира')
  AND material_id IN (SELECT id FROM lookups WHERE kind = 'material' AND name = 'панель')
