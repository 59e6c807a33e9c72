WITH split AS (
  SELECT line_no, raw_line, [nullif(field, '') FOR field IN string_split(raw_line, chr(9))] AS f
  FROM import_lines
  WHERE table_name = 'deals'
), typed AS (
  SELECT *,
         if(regexp_full_match(f[1], '-?[0-9]{1,18}'), f[1], NULL)::BIGINT AS object_id,
         if(regexp_full_match(f[2], '\d{4}-\d\d-\d\d|\d\d?\.\d\d?\.\d{4}')
            AND NOT contains(f[2], '0000'),
            try_strptime(f[2], ['%Y-%m-%d', '%d.%m.%Y'])::DATE, NULL) AS date,
         if(regexp_full_match(f[3], '-?[0-9]{1,18}'), f[3], NULL)::BIGINT AS realtor_id,
         if(regexp_full_match(f[4], '-?[0-9]{1,18}(\.[0-9]+)?'), f[4], NULL)::DOUBLE AS cost
  FROM split
), judged AS (
  SELECT *,
         CASE WHEN coalesce(raw_line, '') = '' OR len(f) > 4
                OR list_count(f) > list_count([object_id, year(date), realtor_id, cost])
                THEN 'malformed'
              WHEN object_id IS NOT NULL AND object_id NOT IN (SELECT id FROM listings)
                OR realtor_id IS NOT NULL AND realtor_id NOT IN (SELECT id FROM realtors)
                THEN 'unknown_reference'
              ELSE 'loaded' END AS verdict
  FROM typed
)
SELECT line_no, verdict,
       (SELECT coalesce(max(id), 0) FROM deals) + row_number() OVER (ORDER BY line_no) AS id,
       object_id, date, realtor_id, cost
FROM judged WHERE verdict = 'loaded'
UNION ALL BY NAME
SELECT line_no, verdict FROM judged WHERE verdict <> 'loaded'
