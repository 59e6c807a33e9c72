WITH ids(table_name, row_id) AS (
  SELECT 'lookups', id FROM lookups
  UNION ALL SELECT 'realtors', id FROM realtors
  UNION ALL SELECT 'listings', id FROM listings
  UNION ALL SELECT 'ratings', id FROM ratings
  UNION ALL SELECT 'deals', id FROM deals
  UNION ALL SELECT 'badge_events', id FROM badge_events
), parents(parent, value) AS (
  SELECT 'listing', id FROM listings
  UNION ALL SELECT 'realtor', id FROM realtors
  UNION ALL SELECT 'lookup ' || kind, id FROM lookups
), links(table_name, row_id, column_name, parent, value) AS (
  SELECT 'listings', id, 'district_id', 'lookup district', district_id FROM listings
  UNION ALL SELECT 'listings', id, 'type_id', 'lookup type', type_id FROM listings
  UNION ALL SELECT 'listings', id, 'material_id', 'lookup material', material_id FROM listings
  UNION ALL SELECT 'listing_rooms', NULL, 'object_id', 'listing', object_id FROM listing_rooms
  UNION ALL SELECT 'ratings', id, 'object_id', 'listing', object_id FROM ratings
  UNION ALL SELECT 'ratings', id, 'parameter_id', 'lookup criterion', parameter_id FROM ratings
  UNION ALL SELECT 'deals', id, 'object_id', 'listing', object_id FROM deals
  UNION ALL SELECT 'deals', id, 'realtor_id', 'realtor', realtor_id FROM deals
  UNION ALL SELECT 'badge_events', id, 'realtor_id', 'realtor', realtor_id FROM badge_events
  UNION ALL SELECT 'salary_postings', NULL, 'realtor_id', 'realtor', realtor_id FROM salary_postings
), broken(table_name, row_id, column_name, rule) AS (
  SELECT table_name, row_id, 'id', 'bad_key' FROM ids
  QUALIFY row_id IS NULL OR count(*) OVER (PARTITION BY table_name, row_id) > 1
  UNION ALL
  SELECT table_name, row_id, column_name, 'orphan'
  FROM links ANTI JOIN parents USING (parent, value) WHERE value IS NOT NULL
  UNION ALL SELECT 'listings', id, 'address', 'too_long' FROM listings WHERE length(address) > 64
  UNION ALL SELECT 'lookups', id, 'name', 'too_long' FROM lookups WHERE length(name) > 32
  UNION ALL SELECT 'realtors', id, 's_name', 'too_long' FROM realtors WHERE length(s_name) > 32
  UNION ALL SELECT 'realtors', id, 'f_name', 'too_long' FROM realtors WHERE length(f_name) > 32
  UNION ALL SELECT 'realtors', id, 't_name', 'too_long' FROM realtors WHERE length(t_name) > 32
  UNION ALL SELECT 'realtors', id, 'contacts', 'too_long' FROM realtors WHERE length(contacts) > 24
  UNION ALL SELECT 'realtors', id, 'passport', 'too_long' FROM realtors WHERE length(passport) > 11
  UNION ALL
  SELECT 'listing_rooms', NULL, 'room_type_id', 'out_of_range' FROM listing_rooms
  WHERE room_type_id NOT BETWEEN 1 AND 4
  UNION ALL SELECT 'listing_rooms', NULL, 'square', 'out_of_range' FROM listing_rooms WHERE square <= 0
)
SELECT table_name, row_id, column_name, rule, count(*) AS violations FROM broken GROUP BY ALL
