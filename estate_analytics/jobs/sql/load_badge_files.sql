WITH split AS (
  SELECT line_no, raw_line, [nullif(field, '') FOR field IN string_split(raw_line, chr(9))] AS f
  FROM import_lines
  WHERE table_name = 'badge_events'
), typed AS (
  SELECT *,
         if(regexp_full_match(f[1], '-?[0-9]{1,18}'), f[1], NULL)::BIGINT AS realtor_id,
         if(regexp_full_match(f[2], '\d{4}-\d\d-\d\d[, ]([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND f[2] NOT LIKE '0000%',
            try_strptime(replace(f[2], ',', ' '), '%Y-%m-%d %H:%M:%S'), NULL) AS action_time,
         if(regexp_full_match(f[3], '-?[0-9]{1,9}'), f[3], NULL)::INTEGER AS action_type
  FROM split
), judged AS (
  SELECT *,
         CASE WHEN coalesce(raw_line, '') = '' OR len(f) > 3
                OR list_count(f) > list_count([realtor_id, year(action_time), action_type])
                THEN 'malformed'
              WHEN realtor_id IS NOT NULL AND realtor_id NOT IN (SELECT id FROM realtors)
                THEN 'unknown_reference'
              ELSE 'loaded' END AS verdict
  FROM typed
)
SELECT line_no, verdict,
       (SELECT coalesce(max(id), 0) FROM badge_events) + row_number() OVER (ORDER BY line_no) AS id,
       realtor_id, action_time, action_type
FROM judged WHERE verdict = 'loaded'
UNION ALL BY NAME
SELECT line_no, verdict FROM judged WHERE verdict <> 'loaded'
