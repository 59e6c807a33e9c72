SELECT DISTINCT concat_ws(' ', s_name, f_name[1:1] || '.', t_name[1:1] || '.') AS name
FROM realtors
WHERE id IN (
  SELECT s.realtor_id
  FROM deals s
  JOIN listings l ON l.id = s.object_id
  WHERE l.district_id IN (SELECT id FROM lookups WHERE kind = 'district')
  GROUP BY ALL
  HAVING count(DISTINCT l.district_id) > 2
)
