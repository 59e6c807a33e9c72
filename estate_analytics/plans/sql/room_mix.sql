SELECT if(rooms = 1, 'Однокомнатная', 'Двухкомнатная') AS label, count(*) AS listing_count
FROM listings
WHERE rooms IN (1, 2)
  AND district_id IN (SELECT id FROM lookups WHERE kind = 'district' AND name = 'Верескино')
GROUP BY ALL
