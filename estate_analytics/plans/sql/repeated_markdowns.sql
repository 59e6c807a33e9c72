WITH runs AS (
  SELECT id, date, cost, square,
         unnest(generate_series(DATE '2022-07-01', DATE '2023-06-01', INTERVAL 1 MONTH)) AS run_day
  FROM listings
), factors AS (
  SELECT r.id, r.cost, r.square,
         CASE WHEN r.date < run_day - INTERVAL 12 MONTH AND avg(g.rate) < 4 THEN 0.8
              WHEN r.date < run_day - INTERVAL 9 MONTH AND avg(g.rate) < 5 THEN 0.9
              WHEN r.date < run_day - INTERVAL 6 MONTH AND avg(g.rate) < 6 THEN 0.95
              ELSE 1 END AS factor
  FROM runs r
  LEFT JOIN ratings g ON g.object_id = r.id AND g.date < r.run_day
  GROUP BY r.id, r.date, r.cost, r.square, run_day
)
SELECT id, count_if(factor < 1)::INTEGER AS markdowns,
       if(square <> 0, cost * product(factor), NULL) AS final_cost
FROM factors
GROUP BY id, cost, square
