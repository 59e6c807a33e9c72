SELECT id, address, floor, rooms
FROM listings
WHERE rooms > 2
  AND type_id IN (SELECT id FROM lookups WHERE kind = 'type' AND name = 'Дом')
  AND district_id IN (SELECT id FROM lookups WHERE kind = 'district' AND name = 'Верескино')
