SELECT max(square) AS max_area
FROM listings
WHERE id IN (SELECT object_id FROM deals WHERE cost > 10000000)
