SELECT d.name AS district, avg(l.cost) AS mean_price
FROM listings l
JOIN lookups d ON d.id = l.district_id AND d.kind = 'district' AND d.name IS NOT NULL
GROUP BY ALL
