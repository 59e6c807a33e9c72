WITH last_changes AS (
  FROM listing_changes
  WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY seq DESC) = 1
)
SELECT * FROM listings WHERE id NOT IN (SELECT object_id FROM last_changes)
UNION ALL
SELECT * EXCLUDE (seq, op, ts, actor) FROM last_changes WHERE op <> 'DELETE'
