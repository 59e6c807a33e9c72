WITH swipes AS (
  SELECT realtor_id, action_time::DATE AS work_date, action_time, action_type,
         if(action_type = 1 AND lead(action_type) OVER that_day = 2,
            date_diff('microsecond', action_time, lead(action_time) OVER that_day), NULL) AS stay
  FROM badge_events
  WHERE realtor_id IN (SELECT id FROM realtors) AND action_time IS NOT NULL AND action_type IN (1, 2)
  WINDOW that_day AS (PARTITION BY realtor_id, action_time::DATE ORDER BY action_time, id)
)
SELECT realtor_id, work_date,
       min(action_time) FILTER (action_type = 1) AS first_entry,
       max(action_time) FILTER (action_type = 2) AS last_exit,
       count(stay) AS stays, coalesce(sum(stay), 0)::BIGINT AS worked_micros,
       count(*) - 2 * count(stay) AS unpaired
FROM swipes
GROUP BY ALL
