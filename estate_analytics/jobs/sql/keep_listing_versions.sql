WITH events AS (
  SELECT id AS object_id, 'STORED' AS op, * EXCLUDE (id) FROM listings
  UNION ALL BY NAME
  SELECT DISTINCT * FROM listing_changes WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
), states AS (
  SELECT *, if(op = 'DELETE', NULL, json_array(district_id, address, floor, rooms, type_id, status,
               cost, description, material_id, square, date, cost_per_m2)::VARCHAR) AS content
  FROM events
), effective AS (
  FROM states
  QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY object_id ORDER BY seq NULLS FIRST)
)
SELECT object_id, count(content) OVER in_order AS version, seq AS from_seq,
       lead(seq) OVER in_order AS to_seq, ts AS valid_from, lead(ts) OVER in_order AS valid_to,
       status, cost, square
FROM effective
WINDOW in_order AS (PARTITION BY object_id ORDER BY seq NULLS FIRST)
QUALIFY content IS NOT NULL
