WITH RECURSIVE requests AS MATERIALIZED (
  SELECT q.*, l.square AS area, row_number() OVER (PARTITION BY l.id ORDER BY seq) AS turn
  FROM (SELECT DISTINCT * FROM room_requests) q
  JOIN listings l ON l.id = q.object_id
), replay AS (
  SELECT l.id AS object_id, 0::BIGINT AS turn, NULL::BIGINT AS seq, false AS is_refused,
         (SELECT sum(r.square) FROM listing_rooms r WHERE r.object_id = l.id) AS held
  FROM listings l
  UNION ALL
  SELECT q.object_id, q.turn, q.seq,
         coalesce(room_type_id NOT BETWEEN 1 AND 4 OR square <= 0
                  OR round(square + r.held - area, 6) > 0.5, false) AS fails,
         if(fails, r.held, coalesce(r.held + square, r.held, square))
  FROM replay r
  JOIN requests q ON q.object_id = r.object_id AND q.turn = r.turn + 1
)
SELECT object_id, count(*) FILTER (NOT is_refused) AS accepted,
       count(*) FILTER (is_refused) AS refused, min(seq) FILTER (is_refused) AS first_refused_seq,
       last(held ORDER BY turn) AS held_area
FROM replay
WHERE turn > 0
GROUP BY object_id
