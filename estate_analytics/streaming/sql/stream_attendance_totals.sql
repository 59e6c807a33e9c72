WITH swipes AS (
  SELECT realtor_id, action_type = 1 AS came, action_type = 2 AS went, action_time::TIME AS clock
  FROM badge_events
), added AS (
  SELECT realtor_id,
         CASE WHEN came AND clock > '09:00' AND clock < '13:00' THEN TIME '09:00'
              WHEN came AND clock > '14:00' AND clock < '18:00' THEN TIME '14:00' END AS due,
         CASE WHEN came AND clock < '09:00' THEN TIME '09:00'
              WHEN went AND clock > '13:00' AND clock < '14:00' THEN TIME '13:00'
              WHEN went AND clock > '18:00' THEN TIME '18:00' END AS free,
         date_diff('microsecond', due, clock) AS late,
         abs(date_diff('microsecond', free, clock)) AS overtime
  FROM swipes
)
SELECT r.id AS realtor_id, coalesce(sum(late), 0)::BIGINT AS late_micros,
       coalesce(sum(overtime), 0)::BIGINT AS overtime_micros
FROM realtors r
LEFT JOIN added ON added.realtor_id = r.id
GROUP BY r.id
