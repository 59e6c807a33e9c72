SELECT d.name AS district, count(*) AS listing_count
FROM listings l
JOIN lookups d ON d.id = l.district_id AND d.kind = 'district'
GROUP BY ALL
