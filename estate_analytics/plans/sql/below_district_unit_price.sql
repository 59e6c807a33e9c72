WITH priced AS (
  SELECT id, address, cost / nullif(square, 0) AS price,
         avg(cost / nullif(square, 0)) OVER (PARTITION BY district_id) AS mean
  FROM listings
  WHERE district_id IN (SELECT id FROM lookups WHERE kind = 'district')
)
SELECT id, address FROM priced WHERE mean - price > 1e-12 * abs(mean)
