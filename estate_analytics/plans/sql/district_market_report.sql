WITH supply AS (
  SELECT district_id, count(*) AS listing_count, count(*) FILTER (status) AS for_sale_count,
         avg(cost / nullif(square, 0)) AS mean_unit_price
  FROM listings
  GROUP BY ALL
), sold AS (
  SELECT district_id, count(*) AS deal_count, sum(s.cost) AS revenue,
         count(DISTINCT realtor_id) AS realtor_count
  FROM deals s
  JOIN listings l ON l.id = s.object_id
  GROUP BY ALL
), rated AS (
  SELECT district_id, avg(rate) AS mean_rate
  FROM ratings g
  JOIN listings l ON l.id = g.object_id
  GROUP BY ALL
)
SELECT d.id AS district_id, d.name AS district, coalesce(listing_count, 0) AS listing_count,
       coalesce(for_sale_count, 0) AS for_sale_count, mean_unit_price,
       coalesce(deal_count, 0) AS deal_count, revenue,
       coalesce(realtor_count, 0) AS realtor_count, mean_rate
FROM lookups d
LEFT JOIN supply ON supply.district_id = d.id
LEFT JOIN sold ON sold.district_id = d.id
LEFT JOIN rated ON rated.district_id = d.id
WHERE d.kind = 'district'
