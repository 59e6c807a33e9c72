SELECT l.rooms, count(*) AS deal_count
FROM deals s
JOIN listings l ON l.id = s.object_id
WHERE abs(s.cost - l.cost) > 10000
GROUP BY ALL
