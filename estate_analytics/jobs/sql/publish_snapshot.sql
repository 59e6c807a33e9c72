WITH stored(table_name, year) AS (
  SELECT 'listings', year(date) FROM listings
  UNION ALL SELECT 'ratings', year(date) FROM ratings
  UNION ALL SELECT 'deals', year(date) FROM deals
  UNION ALL SELECT 'badge_events', year(action_time) FROM badge_events
  UNION ALL SELECT 'salary_postings', year FROM salary_postings
  UNION ALL SELECT 'lookups', NULL FROM lookups
  UNION ALL SELECT 'realtors', NULL FROM realtors
  UNION ALL SELECT 'listing_rooms', NULL FROM listing_rooms
)
SELECT table_name, year::INTEGER AS year, count(*) AS row_count FROM stored GROUP BY ALL
