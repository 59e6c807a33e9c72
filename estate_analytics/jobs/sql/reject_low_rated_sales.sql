SELECT DISTINCT seq, deal_id, new_object_id AS object_id, lowest_rate,
       (lowest_rate < 2) IS TRUE AS rejected
FROM deal_changes
LEFT JOIN (SELECT object_id AS rated, min(rate) AS lowest_rate FROM ratings GROUP BY ALL)
  ON rated = new_object_id
WHERE op = 'INSERT'
