SELECT id, mean_rate,
       CASE WHEN date < DATE '2022-06-01' AND mean_rate < 4 THEN 0.8
            WHEN date < DATE '2022-09-01' AND mean_rate < 5 THEN 0.9
            WHEN date < DATE '2022-12-01' AND mean_rate < 6 THEN 0.95
            ELSE 1 END::DOUBLE AS factor,
       cost AS old_cost, cost / nullif(square, 0) * factor * square AS new_cost
FROM listings
LEFT JOIN (SELECT object_id, avg(rate) AS mean_rate FROM ratings GROUP BY ALL) ON object_id = id
