WITH changes AS (
  SELECT DISTINCT *, new_cost::VARCHAR::DECIMAL(28, 2) * 0.05 AS new_share,
         old_cost::VARCHAR::DECIMAL(28, 2) * 0.05 AS old_share
  FROM deal_changes
), credits AS (
  SELECT * FROM changes
  WHERE op IN ('INSERT', 'UPDATE') AND new_object_id IS NOT NULL AND new_date IS NOT NULL
    AND new_realtor_id IS NOT NULL AND new_cost IS NOT NULL
), opened AS (
  SELECT new_realtor_id AS realtor_id, min(seq) AS since, sum(new_share) AS credited
  FROM credits
  GROUP BY ALL
), totals AS (
  SELECT realtor_id, credited,
         (SELECT coalesce(sum(old_share), 0) FROM changes
          WHERE op = 'DELETE' AND old_realtor_id = realtor_id AND seq > since) AS debited,
         (SELECT coalesce(sum(old_share), 0) FROM credits
          WHERE op = 'UPDATE' AND old_realtor_id = realtor_id) AS superseded
  FROM opened
)
SELECT realtor_id, (credited - debited)::DECIMAL(38, 4) AS bonus,
       (credited - debited - superseded)::DECIMAL(38, 4) AS net_bonus
FROM totals
