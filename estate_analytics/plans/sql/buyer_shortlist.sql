WITH flats AS (
  SELECT *, cost / square AS unit_price,
         avg(cost / square) OVER (PARTITION BY district_id) AS district_mean
  FROM listings
  WHERE cost > 0 AND square > 0
    AND type_id IN (SELECT id FROM lookups WHERE kind = 'type' AND name = 'Квартира')
    AND district_id IN (SELECT id FROM lookups WHERE kind = 'district')
), rated AS (
  SELECT object_id, avg(rate) AS mean_rate FROM ratings GROUP BY ALL HAVING min(rate) >= 2
)
SELECT id, district_id, address, unit_price, district_mean, mean_rate,
       (cost - 200000) * (4 / 1200) / (1 - pow(1 + 4 / 1200, -12)) AS payment
FROM flats
JOIN rated ON object_id = id
WHERE status AND mean_rate > 3.5 AND district_mean - unit_price > 1e-12 * district_mean
