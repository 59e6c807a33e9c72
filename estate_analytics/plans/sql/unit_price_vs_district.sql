WITH priced AS (
  SELECT id, district_id, cost / nullif(square, 0) AS sqm_price,
         avg(cost / nullif(square, 0)) OVER (PARTITION BY district_id) AS mean
  FROM listings
)
SELECT id, sqm_price,
       if(district_id IS NOT NULL AND sqm_price - mean > 1e-12 * abs(mean),
          'Больше средней', 'Меньше средней') AS label
FROM priced
