WITH waits AS (
  SELECT l.id, age(min(s.date)::TIMESTAMP, l.date::TIMESTAMP) AS wait
  FROM listings l
  LEFT JOIN deals s ON s.object_id = l.id
  GROUP BY l.id, l.date
), ages AS (
  SELECT id, 12 * year(wait) + month(wait) AS months, 30 * months + day(wait) AS days FROM waits
)
SELECT id,
       CASE WHEN days <= 90 THEN 'Очень быстро' WHEN days < 180 THEN 'Быстро'
            WHEN days < 360 THEN 'Долго' WHEN days >= 360 THEN 'Очень долго' END AS message,
       months::INTEGER AS months
FROM ages
