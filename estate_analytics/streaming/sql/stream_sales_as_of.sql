WITH priced AS (
  SELECT s.*, CASE WHEN c.seq IS NULL THEN l.cost WHEN c.op <> 'DELETE' THEN c.cost END AS asking_price,
         (SELECT min(rate) FROM ratings r
          WHERE r.object_id = new_object_id AND r.date <= new_date) AS lowest_rate
  FROM (SELECT DISTINCT * FROM deal_changes WHERE op IN ('INSERT', 'UPDATE')) s
  LEFT JOIN listings l ON l.id = new_object_id
  LEFT JOIN listing_changes c ON c.object_id = new_object_id AND c.ts <= s.ts
  QUALIFY row_number() OVER (PARTITION BY s.seq ORDER BY c.ts DESC, c.seq DESC) = 1
)
SELECT seq, new_object_id AS object_id, asking_price,
       coalesce(new_cost / nullif(asking_price::FLOAT::DOUBLE, 0) NOT BETWEEN 0.8 AND 1.2, false)
         AS price_warning,
       lowest_rate, coalesce(op = 'INSERT' AND lowest_rate < 2, false) AS low_rated
FROM priced
