WITH sold AS (SELECT * FROM deals WHERE year(date) = 2022)
SELECT t.name AS type_name, count(*) AS quantity,
       100 * count(*) / (SELECT count(*) FROM sold) AS share, sum(s.cost) AS total
FROM sold s
JOIN listings l ON l.id = s.object_id
JOIN lookups t ON t.id = l.type_id AND t.kind = 'type'
GROUP BY t.name
