SELECT d.id AS district_id, d.name AS district
FROM listings l
JOIN lookups d ON d.id = l.district_id AND d.kind = 'district'
GROUP BY ALL
HAVING round(avg(l.square), 9) > 65
