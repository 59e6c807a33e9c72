WITH graded AS (
  SELECT g.object_id, c.name AS criterion,
         least(greatest(floor(coalesce(avg(g.rate), 0)) - 4, 1), 5)::INTEGER AS points
  FROM ratings g
  JOIN listings l ON l.id = g.object_id
  JOIN lookups c ON c.id = g.parameter_id AND c.kind = 'criterion'
  GROUP BY ALL
)
SELECT object_id, criterion, points || ' из 5' AS grade,
       ['неудовлетворительно', 'удовлетворительно', 'хорошо', 'очень хорошо', 'превосходно'][points]
         AS verdict
FROM graded
