WITH sold AS (
  SELECT DISTINCT seq, ts, new_object_id AS object_id, new_cost AS sale_price
  FROM deal_changes
  WHERE op = 'INSERT'
)
SELECT s.seq, s.object_id, s.sale_price, c.seq AS listing_seq,
       CASE WHEN c.seq IS NULL THEN l.cost WHEN c.op <> 'DELETE' THEN c.cost END AS asking_price,
       s.sale_price / nullif(asking_price, 0) AS ratio
FROM sold s
LEFT JOIN listings l ON l.id = s.object_id
LEFT JOIN listing_changes c ON c.object_id = s.object_id AND c.ts <= s.ts
QUALIFY row_number() OVER (PARTITION BY s.seq ORDER BY c.ts DESC, c.seq DESC) = 1
