WITH swipes AS (
  SELECT realtor_id, action_type = 1 AS came, action_type = 2 AS went, action_time::TIME AS clock,
         CASE WHEN came AND clock > '09:00' AND clock < '13:00' THEN TIME '09:00'
              WHEN came AND clock > '14:00' AND clock < '18:00' THEN TIME '14:00' END AS due,
         CASE WHEN came AND clock < '09:00' THEN TIME '09:00'
              WHEN went AND clock > '13:00' AND clock < '14:00' THEN TIME '13:00'
              WHEN went AND clock > '18:00' THEN TIME '18:00' END AS free
  FROM badge_events
), staff AS (
  SELECT r.id, (r.base_salary * 100)::HUGEINT AS cents,
         coalesce(sum(date_diff('microsecond', due, clock)), 0) AS late,
         coalesce(sum(abs(date_diff('microsecond', free, clock))), 0) AS overtime
  FROM realtors r
  LEFT JOIN swipes ON swipes.realtor_id = r.id
  GROUP BY ALL
), terms AS (
  -- The two products are in hundredths of a cent, so that they stay whole numbers.
  SELECT id, cents, row_number() OVER (ORDER BY cents DESC NULLS FIRST, id) AS salary_rank,
         cents * (100 - if(late > 3600000000, 20, 5) * (late // 600000000))
               * if(late = 0, 10 + overtime // 3600000000, 10) // 10 AS performance,
         if(cents < (2 * sum(cents) OVER () + count(cents) OVER ()) // (2 * count(cents) OVER ()),
            50000, 20000) + if(max(overtime) OVER () = 0, 30000, 0) AS allowances
  FROM staff
)
SELECT id, salary_rank,
       ((cents + allowances + list_sum([
           sign(x) * (abs(x) // 100 + (abs(x) % 100 > 50 OR abs(x) % 200 = 150)::INTEGER)
           FOR x IN [performance, cents * 25 * (salary_rank % 2)]
         ]))::DECIMAL(30, 0) * 0.01)::DECIMAL(19, 2) AS pay
FROM terms
