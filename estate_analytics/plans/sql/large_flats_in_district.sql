SELECT id, address, description
FROM listings
WHERE square > 30
  AND type_id IN (SELECT id FROM lookups WHERE kind = 'type' AND name = 'Квартира')
  AND district_id IN (SELECT id FROM lookups WHERE kind = 'district' AND name = 'Верескино')
