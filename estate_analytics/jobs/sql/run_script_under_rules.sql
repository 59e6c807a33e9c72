WITH RECURSIVE sent_listings AS MATERIALIZED (
  SELECT seq, object_id AS id, status, square,
         CASE WHEN length(address) > 64 THEN 'too_long'
              WHEN district_id IS NOT NULL
                   AND district_id NOT IN (SELECT id FROM lookups WHERE kind = 'district')
                OR type_id IS NOT NULL AND type_id NOT IN (SELECT id FROM lookups WHERE kind = 'type')
                OR material_id IS NOT NULL
                   AND material_id NOT IN (SELECT id FROM lookups WHERE kind = 'material')
                THEN 'orphan' END AS fault
  FROM (SELECT DISTINCT * FROM listing_changes WHERE op = 'INSERT')
), new_listings AS MATERIALIZED (
  SELECT id, status, square,
         if(id IN (SELECT id FROM listings)
            OR EXISTS (FROM sent_listings e WHERE e.id = s.id AND e.seq < s.seq AND e.fault IS NULL),
            'duplicate_key', coalesce(fault, 'applied')) AS verdict
  FROM sent_listings s
), all_listings AS MATERIALIZED (
  SELECT id, status, square AS area FROM listings
  UNION ALL
  SELECT id, status, square FROM new_listings WHERE verdict = 'applied'
), sent_rooms AS MATERIALIZED (
  SELECT seq, object_id, room_type_id, square, area,
         CASE WHEN object_id IS NOT NULL AND l.id IS NULL THEN 'orphan'
              WHEN room_type_id NOT BETWEEN 1 AND 4 OR square <= 0 THEN 'out_of_range' END AS fault
  FROM (SELECT DISTINCT * FROM room_requests)
  LEFT JOIN all_listings l ON l.id = object_id
), sound_rooms AS MATERIALIZED (
  SELECT *, if(object_id IS NULL, 1, row_number() OVER (PARTITION BY object_id ORDER BY seq)) AS turn
  FROM sent_rooms WHERE fault IS NULL
), replay AS (
  SELECT *, (SELECT sum(r.square) FROM listing_rooms r WHERE r.object_id = q.object_id) AS held
  FROM sound_rooms q WHERE turn = 1
  UNION ALL
  SELECT q.*, if(round(r.square + r.held - r.area, 6) > 0.5, r.held,
                 coalesce(r.held + r.square, r.held, r.square))
  FROM replay r
  JOIN sound_rooms q ON q.object_id = r.object_id AND q.turn = r.turn + 1
), new_rooms AS MATERIALIZED (
  SELECT object_id, room_type_id, square,
         if(round(square + held - area, 6) > 0.5, 'over_capacity', 'applied') AS verdict
  FROM replay
  UNION ALL
  SELECT object_id, room_type_id, square, fault FROM sent_rooms WHERE fault IS NOT NULL
), rounded_rooms AS MATERIALIZED (
  SELECT object_id, square, round_even(square, 0) AS rounded,
         coalesce(room_type_id NOT BETWEEN 1 AND 4 OR rounded <= 0, false) AS is_faulty
  FROM (SELECT object_id, room_type_id, square FROM listing_rooms
        UNION ALL
        SELECT object_id, room_type_id, square FROM new_rooms WHERE verdict = 'applied')
), overfull AS (
  SELECT l.id
  FROM rounded_rooms JOIN all_listings l ON l.id = object_id
  GROUP BY l.id, area
  HAVING round(sum(if(is_faulty, square, rounded)) - area, 6) > 0.5
), sent_deals AS MATERIALIZED (
  SELECT seq, deal_id AS id, new_object_id AS object_id, l.status,
         CASE WHEN new_object_id IS NOT NULL AND l.id IS NULL
                OR new_realtor_id IS NOT NULL AND new_realtor_id NOT IN (SELECT id FROM realtors)
                THEN 'orphan' END AS fault,
         CASE WHEN new_object_id IS NULL OR new_date IS NULL OR new_realtor_id IS NULL
                OR new_cost IS NULL THEN 'incomplete'
              WHEN new_object_id IN (SELECT r.object_id FROM ratings r WHERE rate < 2) THEN 'low_rated'
              WHEN abs(new_cost) >= 2e35 THEN 'absurd_price' END AS objection
  FROM (SELECT DISTINCT * FROM deal_changes WHERE op = 'INSERT')
  LEFT JOIN all_listings l ON l.id = new_object_id
), keyed_deals AS MATERIALIZED (
  SELECT * REPLACE (
    if(id IN (SELECT id FROM deals)
       OR EXISTS (FROM sent_deals e WHERE e.id = s.id AND e.seq < s.seq AND e.fault IS NULL),
       'duplicate_key', fault) AS fault)
  FROM sent_deals s
), verdicts AS (
  SELECT 1 AS statement, id AS row_id, verdict FROM new_listings
  UNION ALL
  SELECT 2, NULL, verdict FROM new_rooms
  UNION ALL
  SELECT 3, NULL, CASE WHEN is_faulty THEN 'out_of_range'
                       WHEN rounded > square AND object_id IN (FROM overfull) THEN 'over_capacity'
                       ELSE 'applied' END
  FROM rounded_rooms WHERE rounded <> square
  UNION ALL
  SELECT 4, id,
         CASE WHEN fault IS NOT NULL THEN fault
              WHEN NOT status
                OR EXISTS (FROM keyed_deals e WHERE e.object_id = s.object_id AND e.seq < s.seq
                                                AND e.fault IS NULL AND e.objection IS NULL)
                THEN 'already_sold'
              ELSE coalesce(objection, 'applied') END
  FROM keyed_deals s
)
SELECT *, count(*) AS row_count FROM verdicts GROUP BY ALL
