SELECT d.name AS district, round(avg(l.square)::DECIMAL(38, 9), 2)::DOUBLE AS mean_area
FROM listings l
JOIN lookups d ON d.id = l.district_id AND d.kind = 'district'
GROUP BY ALL
