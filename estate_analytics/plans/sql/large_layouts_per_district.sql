SELECT d.name AS district, count(*) AS listing_count
FROM listings l
JOIN lookups d ON d.id = l.district_id AND d.kind = 'district'
WHERE l.id IN (SELECT object_id FROM listing_rooms GROUP BY ALL HAVING round(sum(square), 6) > 40)
GROUP BY ALL
