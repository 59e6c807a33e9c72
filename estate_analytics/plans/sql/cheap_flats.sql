SELECT id, address, description, rooms
FROM listings
WHERE floor = 2 AND cost < 2000000
  AND type_id IN (SELECT id FROM lookups WHERE kind = 'type' AND name = 'Квартира')
  AND material_id IN (SELECT id FROM lookups WHERE kind = 'material' AND name = 'панель')
