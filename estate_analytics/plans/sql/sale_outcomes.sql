WITH sold AS (
  SELECT s.id AS deal_id, s.object_id, (s.cost / nullif(l.cost, 0) - 1) * 100 AS change,
         age(s.date::TIMESTAMP, l.date::TIMESTAMP) AS on_market
  FROM deals s
  JOIN listings l ON l.id = s.object_id
)
SELECT deal_id, object_id, round(change::VARCHAR::DECIMAL(38, 9), 2)::DOUBLE AS diff_percent,
       (12 * year(on_market) + month(on_market))::INTEGER AS months
FROM sold
