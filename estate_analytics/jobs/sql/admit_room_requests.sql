WITH RECURSIVE requests AS MATERIALIZED (
  SELECT q.seq, q.object_id, q.square, l.id AS listing, l.square AS area,
         if(l.id IS NULL, 1, row_number() OVER (PARTITION BY l.id ORDER BY seq)) AS turn,
         CASE WHEN room_type_id NOT BETWEEN 1 AND 4 OR q.square <= 0 THEN 'bad_room'
              WHEN q.object_id IS NOT NULL AND l.id IS NULL THEN 'unknown_listing'
              ELSE 'accepted' END AS if_it_fits
  FROM (SELECT DISTINCT * FROM room_requests) q
  LEFT JOIN listings l ON l.id = q.object_id
), replay AS (
  SELECT *, (SELECT sum(square) FROM listing_rooms WHERE listing_rooms.object_id = listing) AS held
  FROM requests WHERE turn = 1
  UNION ALL
  SELECT q.*, CASE WHEN r.if_it_fits <> 'accepted' OR round(r.square + r.held - r.area, 6) > 0.5
                     THEN r.held
                   ELSE coalesce(r.held + r.square, r.held, r.square) END
  FROM replay r
  JOIN requests q ON q.listing = r.listing AND q.turn = r.turn + 1
)
SELECT seq, object_id, round_even(round(square + held - area, 6), 0)::BIGINT AS excess,
       if(excess > 0, 'over_capacity', if_it_fits) AS verdict
FROM replay
