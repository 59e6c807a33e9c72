SELECT t.name AS type_name, count(*) AS listing_count
FROM listings l
JOIN lookups t ON t.id = l.type_id AND t.kind = 'type'
WHERE l.rooms = 2
GROUP BY ALL
