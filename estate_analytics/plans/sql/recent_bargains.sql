WITH baselines AS (
  SELECT district_id, avg(cost / nullif(square, 0)) AS mean
  FROM listings
  WHERE district_id IN (SELECT id FROM lookups WHERE kind = 'district')
    AND type_id IN (SELECT id FROM lookups WHERE kind = 'type' AND name = 'Квартира')
  GROUP BY ALL
)
SELECT s.id AS deal_id, l.address,
       CASE WHEN l.status THEN 'в продаже' WHEN NOT l.status THEN 'продано' END AS status_label
FROM deals s
JOIN listings l ON l.id = s.object_id
JOIN baselines USING (district_id)
WHERE s.date BETWEEN DATE '2023-01-02' AND DATE '2023-05-01'
  AND mean - l.cost / nullif(l.square, 0) > 1e-12 * abs(mean)
