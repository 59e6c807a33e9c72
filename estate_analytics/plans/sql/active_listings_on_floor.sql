SELECT l.id, l.address, l.description, l.date, d.name AS district
FROM listings l
JOIN lookups d ON d.id = l.district_id AND d.kind = 'district'
WHERE l.floor = 2 AND l.status
