WITH deciding AS (
  SELECT * FROM deal_changes WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
  QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY seq DESC) = 1
)
SELECT *, NULL::BIGINT AS last_seq FROM deals WHERE id NOT IN (SELECT deal_id FROM deciding)
UNION ALL
SELECT deal_id, new_object_id, new_date, new_realtor_id, new_cost, seq
FROM deciding WHERE op <> 'DELETE'
