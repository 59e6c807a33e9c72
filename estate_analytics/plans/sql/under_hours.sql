WITH swipes AS (
  SELECT realtor_id, action_type = 1 AS came, action_type = 2 AS went,
         date_diff('microsecond', date_trunc('day', action_time), action_time) AS clock
  FROM badge_events
  WHERE action_time::DATE BETWEEN DATE '2023-04-25' AND DATE '2023-05-07'
)
SELECT realtor_id, r.s_name,
       (sum(clock) FILTER (went) - sum(clock) FILTER (came))::BIGINT AS worked_micros
FROM swipes
JOIN realtors r ON r.id = realtor_id
GROUP BY ALL
HAVING worked_micros < 40 * 3600000000
