WITH sent_listings AS MATERIALIZED (
  SELECT object_id AS id, status, row_number() OVER (ORDER BY seq) AS turn,
         CASE WHEN length(address) > 64 THEN 'too_long'
              WHEN district_id IS NOT NULL
                   AND district_id NOT IN (SELECT id FROM lookups WHERE kind = 'district')
                OR type_id IS NOT NULL AND type_id NOT IN (SELECT id FROM lookups WHERE kind = 'type')
                OR material_id IS NOT NULL
                   AND material_id NOT IN (SELECT id FROM lookups WHERE kind = 'material')
                THEN 'orphan' END AS fault
  FROM listing_changes
  WHERE op = 'INSERT'
), new_listings AS MATERIALIZED (
  SELECT id, status,
         if(id IN (SELECT id FROM listings)
            OR EXISTS (FROM sent_listings e WHERE e.id = s.id AND e.turn < s.turn AND e.fault IS NULL),
            'duplicate_key', coalesce(fault, 'applied')) AS verdict
  FROM sent_listings s
), all_listings AS (
  SELECT id, status FROM listings
  UNION ALL
  SELECT id, status FROM new_listings WHERE verdict = 'applied'
), sent_deals AS MATERIALIZED (
  SELECT deal_id AS id, new_object_id AS object_id, row_number() OVER (ORDER BY seq) AS turn,
         CASE WHEN new_object_id IS NOT NULL AND new_object_id NOT IN (SELECT id FROM all_listings)
                OR new_realtor_id IS NOT NULL AND new_realtor_id NOT IN (SELECT id FROM realtors)
                THEN 'orphan' END AS fault
  FROM deal_changes
  WHERE op = 'INSERT'
), new_deals AS MATERIALIZED (
  SELECT id, object_id,
         if(id IN (SELECT id FROM deals)
            OR EXISTS (FROM sent_deals e WHERE e.id = s.id AND e.turn < s.turn AND e.fault IS NULL),
            'duplicate_key', coalesce(fault, 'applied')) AS verdict
  FROM sent_deals s
), referred_to AS (
  SELECT object_id FROM deals
  UNION SELECT object_id FROM new_deals WHERE verdict = 'applied'
  UNION SELECT object_id FROM ratings
  UNION SELECT object_id FROM listing_rooms
), verdicts AS (
  SELECT 1 AS statement, id AS row_id, verdict FROM new_listings
  UNION ALL
  SELECT 2, id, verdict FROM new_deals
  UNION ALL
  SELECT 3, id, if(rate / 2 NOT BETWEEN 0 AND 5, 'out_of_range', 'applied') FROM ratings
  UNION ALL
  SELECT 4, id, if(length(passport) <> 11 OR passport[5] <> ' ', 'bad_passport', 'applied')
  FROM realtors
  UNION ALL
  SELECT 5, id, if(id IN (FROM referred_to), 'referenced', 'applied')
  FROM all_listings WHERE NOT status
)
SELECT *, count(*) AS row_count FROM verdicts GROUP BY ALL
