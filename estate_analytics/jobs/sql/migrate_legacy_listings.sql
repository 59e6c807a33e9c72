WITH split AS (
  SELECT line_no, [nullif(field, '') FOR field IN string_split(raw_line, chr(9))] AS f
  FROM import_lines
  WHERE table_name = 'reo'
), typed AS (
  SELECT line_no, f,
         [if(regexp_full_match(x, '-?[0-9]{1,18}'), x, NULL)::BIGINT FOR x IN f] AS whole,
         [if(regexp_full_match(x, '-?[0-9]{1,18}(\.[0-9]+)?'), x, NULL)::DOUBLE FOR x IN f] AS number,
         CASE lower(f[7]) WHEN 'true' THEN true WHEN 'false' THEN false END AS status,
         if(regexp_full_match(f[12], '\d{4}-\d\d-\d\d|\d\d?\.\d\d?\.\d{4}')
            AND NOT contains(f[12], '0000'),
            try_strptime(f[12], ['%Y-%m-%d', '%d.%m.%Y'])::DATE, NULL) AS date
  FROM split
)
SELECT whole[1] AS id, whole[2] AS district_id, f[3] AS address, whole[4] AS floor,
       whole[5] AS rooms, whole[6] AS type_id, status, number[8] AS cost, f[9] AS description,
       whole[10] AS material_id, number[11] AS square, date, NULL::DOUBLE AS cost_per_m2
FROM typed
WHERE len(f) <= 12
  AND list_count(f) = list_count(list_select(whole, [1, 2, 4, 5, 6, 10]))
                      + list_count(list_select(number, [8, 11]))
                      + list_count([f[3], f[9], status::VARCHAR, date::VARCHAR])
  AND whole[1] IS NOT NULL AND whole[1] NOT IN (SELECT id FROM listings)
QUALIFY line_no = min(line_no) OVER (PARTITION BY whole[1])
