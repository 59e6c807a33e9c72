WITH swipes AS (
  SELECT realtor_id, date_trunc('week', action_time)::DATE AS week_start, action_type = 2 AS went,
         date_diff('microsecond', date_trunc('day', action_time), action_time) AS clock
  FROM badge_events
  WHERE realtor_id IN (SELECT id FROM realtors) AND action_time IS NOT NULL AND action_type IN (1, 2)
)
SELECT realtor_id, week_start, count(*) FILTER (NOT went) AS entries, count(*) FILTER (went) AS exits,
       (sum(clock) FILTER (went) - sum(clock) FILTER (NOT went))::BIGINT AS worked_micros,
       coalesce(worked_micros < 40 * 3600000000, false) AS under_hours
FROM swipes
GROUP BY realtor_id, week_start
