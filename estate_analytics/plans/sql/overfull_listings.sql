SELECT r.object_id, sum(r.square) AS room_area, l.square,
       round_even(round(sum(r.square) - l.square, 6), 0)::BIGINT AS excess
FROM listing_rooms r
JOIN listings l ON l.id = r.object_id
GROUP BY r.object_id, l.square
HAVING excess > 0
