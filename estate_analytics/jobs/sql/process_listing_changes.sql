WITH deciding AS (
  SELECT * FROM listing_changes WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY seq DESC) = 1
)
SELECT *, NULL::BIGINT AS last_seq FROM listings WHERE id NOT IN (SELECT object_id FROM deciding)
UNION ALL
SELECT object_id, district_id, address, floor, rooms, type_id, status, square * cost_per_m2,
       description, material_id, square, date, cost_per_m2, seq
FROM deciding WHERE op <> 'DELETE'
