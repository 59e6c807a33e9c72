WITH yearly AS (
  SELECT l.district_id, year(s.date)::INTEGER AS year, count(*) AS deal_count,
         avg(s.cost / l.square) AS mean_unit_price
  FROM deals s
  JOIN listings l ON l.id = s.object_id
  JOIN lookups d ON d.id = l.district_id AND d.kind = 'district'
  WHERE s.date IS NOT NULL AND s.cost > 0 AND l.square > 0
  GROUP BY ALL
)
SELECT y.*, 100 * y.mean_unit_price / earlier.mean_unit_price AS price_index
FROM yearly y
LEFT JOIN yearly earlier ON earlier.district_id = y.district_id AND earlier.year = y.year - 1
