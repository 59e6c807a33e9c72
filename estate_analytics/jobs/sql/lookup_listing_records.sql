WITH records AS (
  SELECT 'listings' AS table_name, id AS row_id, id AS object_id, date, cost AS value FROM listings
  UNION ALL
  SELECT 'ratings', id, object_id, date, rate FROM ratings
  UNION ALL
  SELECT 'deals', id, object_id, date, cost FROM deals
)
SELECT r.*, l.status, l.cost AS asking_price
FROM records r
LEFT JOIN listings l ON l.id = r.object_id
WHERE r.object_id IN (SELECT old_object_id FROM deal_changes WHERE op = 'DELETE')
