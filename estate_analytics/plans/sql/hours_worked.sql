WITH swipes AS (
  SELECT realtor_id, action_type = 1 AS came, action_type = 2 AS went,
         action_time >= TIMESTAMP '2023-05-15' AS in_week,
         date_diff('microsecond', date_trunc('day', action_time), action_time) AS clock
  FROM badge_events
  WHERE action_time::DATE BETWEEN DATE '2023-05-09' AND DATE '2023-05-21'
)
SELECT r.id AS realtor_id,
       (sum(clock) FILTER (went) - sum(clock) FILTER (came))::BIGINT AS window_micros,
       (sum(clock) FILTER (went AND in_week) - sum(clock) FILTER (came AND in_week))::BIGINT
         AS week_micros
FROM realtors r
LEFT JOIN swipes ON swipes.realtor_id = r.id
GROUP BY r.id
