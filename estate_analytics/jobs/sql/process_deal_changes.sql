WITH RECURSIVE changes AS MATERIALIZED (
  SELECT c.*, l.status AS stored_status, l.cost::FLOAT::DOUBLE AS asking_price, l.id AS listing,
         if(l.id IS NULL, 1, row_number() OVER (PARTITION BY l.id ORDER BY seq)) AS turn,
         CASE WHEN op = 'DELETE' THEN 'accepted'
              WHEN new_object_id IS NULL OR new_date IS NULL OR new_realtor_id IS NULL
                OR new_cost IS NULL THEN 'incomplete'
              WHEN op = 'INSERT' AND new_object_id IN (SELECT object_id FROM ratings WHERE rate < 2)
                THEN 'low_rated'
              WHEN l.id IS NULL OR new_realtor_id NOT IN (SELECT id FROM realtors)
                THEN 'unknown_reference'
              ELSE 'accepted' END AS unless_sold
  FROM (SELECT DISTINCT * FROM deal_changes WHERE op IN ('INSERT', 'UPDATE', 'DELETE')) c
  LEFT JOIN listings l ON l.id = if(op = 'DELETE', old_object_id, new_object_id)
), replay AS (
  SELECT *, stored_status AS status FROM changes WHERE turn = 1
  UNION ALL
  SELECT c.*, CASE WHEN r.op = 'DELETE' THEN true
                   WHEN r.op = 'INSERT' AND r.status IS NOT FALSE AND r.unless_sold = 'accepted'
                     THEN false
                   ELSE r.status END
  FROM replay r
  JOIN changes c ON c.listing = r.listing AND c.turn = r.turn + 1
)
SELECT seq, op, deal_id, if(op = 'INSERT' AND NOT status, 'already_sold', unless_sold) AS verdict,
       coalesce(verdict = 'accepted' AND op <> 'DELETE'
                AND new_cost / nullif(asking_price, 0) NOT BETWEEN 0.8 AND 1.2, false) AS price_warning
FROM replay
