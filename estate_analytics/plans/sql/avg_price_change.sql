WITH means AS (
  SELECT year(s.date) AS year, avg(s.cost) AS typed, avg(s.cost) FILTER (t.name = 'Дом') AS houses
  FROM deals s
  JOIN listings l ON l.id = s.object_id AND l.type_id IS NOT NULL
  LEFT JOIN lookups t ON t.id = l.type_id AND t.kind = 'type'
  GROUP BY ALL
)
SELECT (max(typed) FILTER (year = 2017) / nullif(max(typed) FILTER (year = 2020), 0) - 1) * 100
         AS delta_all,
       (max(houses) FILTER (year = 2017) / nullif(max(houses) FILTER (year = 2020), 0) - 1) * 100
         AS delta_houses
FROM means
