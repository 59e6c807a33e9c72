WITH names AS (
  SELECT id, if(kind = 'district' AND name = 'Ольхомье', 0, NULL) AS depth FROM lookups
), staff AS (
  SELECT id, if(s_name = 'Вельмиров', 0, NULL) AS depth FROM realtors
), offers AS (
  SELECT l.id, if(date < DATE '2012-01-01', 0, n.depth + 1) AS depth
  FROM listings l LEFT JOIN names n ON n.id = district_id
), fates AS (
  SELECT 'lookups' AS table_name, id AS row_id, depth FROM names
  UNION ALL
  SELECT 'realtors', id, depth FROM staff
  UNION ALL
  SELECT 'listings', id, depth FROM offers
  UNION ALL
  SELECT 'listing_rooms', NULL, depth + 1 FROM listing_rooms LEFT JOIN offers o ON o.id = object_id
  UNION ALL
  SELECT 'ratings', r.id, depth + 1 FROM ratings r LEFT JOIN offers o ON o.id = object_id
  UNION ALL
  SELECT 'deals', d.id, least(o.depth, s.depth) + 1
  FROM deals d LEFT JOIN offers o ON o.id = object_id LEFT JOIN staff s ON s.id = realtor_id
  UNION ALL
  SELECT 'badge_events', b.id, depth + 1 FROM badge_events b LEFT JOIN staff s ON s.id = realtor_id
  UNION ALL
  SELECT 'salary_postings', NULL, depth + 1 FROM salary_postings LEFT JOIN staff s ON s.id = realtor_id
)
SELECT *, count(*) AS row_count FROM fates GROUP BY ALL
