WITH split AS (
  SELECT line_no, raw_line, [nullif(field, '') FOR field IN string_split(raw_line, chr(9))] AS f
  FROM import_lines
  WHERE table_name = 'listings'
), typed AS (
  SELECT line_no, raw_line, f,
         [if(regexp_full_match(x, '-?[0-9]{1,18}'), x, NULL)::BIGINT FOR x IN f] AS whole,
         [if(regexp_full_match(x, '-?[0-9]{1,18}(\.[0-9]+)?'), x, NULL)::DOUBLE FOR x IN f] AS number,
         {district_id: whole[1], address: f[2], floor: whole[3], rooms: whole[4], type_id: whole[5],
          status: CASE lower(f[6]) WHEN 'true' THEN true WHEN 'false' THEN false END,
          cost: number[7], description: f[8], material_id: whole[9], square: number[10],
          date: if(regexp_full_match(f[11], '\d{4}-\d\d-\d\d|\d\d?\.\d\d?\.\d{4}')
            AND NOT contains(f[11], '0000'),
                   try_strptime(f[11], ['%Y-%m-%d', '%d.%m.%Y'])::DATE, NULL)} AS fields
  FROM split
), judged AS (
  SELECT line_no, fields,
         CASE WHEN coalesce(raw_line, '') = '' OR len(f) > 11
                OR list_count(f) > list_count(list_select(whole, [1, 3, 4, 5, 9]))
                                   + list_count(list_select(number, [7, 10]))
                                   + list_count([f[2], f[8], fields.status::VARCHAR, fields.date::VARCHAR])
                THEN 'malformed'
              WHEN length(f[2]) > 64 THEN 'too_long'
              WHEN f[1] IS NOT NULL AND whole[1] NOT IN (SELECT id FROM lookups WHERE kind = 'district')
                OR f[5] IS NOT NULL AND whole[5] NOT IN (SELECT id FROM lookups WHERE kind = 'type')
                OR f[9] IS NOT NULL AND whole[9] NOT IN (SELECT id FROM lookups WHERE kind = 'material')
                THEN 'unknown_reference'
              ELSE 'loaded' END AS verdict
  FROM typed
)
SELECT line_no, verdict,
       (SELECT coalesce(max(id), 0) FROM listings) + row_number() OVER (ORDER BY line_no) AS id,
       fields.*
FROM judged WHERE verdict = 'loaded'
UNION ALL BY NAME
SELECT line_no, verdict FROM judged WHERE verdict <> 'loaded'
