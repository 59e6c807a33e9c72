SELECT r.object_id, r.room_type_id,
       round((l.square / nullif(r.square, 0))::DECIMAL(38, 9), 2)::DOUBLE AS ratio,
       100 * sum(r.square) OVER (PARTITION BY r.object_id, r.room_type_id)
         / nullif(l.square, 0) AS type_share
FROM listing_rooms r
JOIN listings l ON l.id = r.object_id
