WITH latest AS (
  SELECT if(op = 'DELETE', old_object_id, new_object_id) AS id,
         arg_max(op, seq) = 'DELETE' AS status, max(seq) AS last_seq
  FROM deal_changes
  WHERE op IN ('INSERT', 'DELETE')
  GROUP BY ALL
)
SELECT id, coalesce(latest.status, listings.status) AS status, last_seq
FROM listings
LEFT JOIN latest USING (id)
