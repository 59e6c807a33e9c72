WITH sold AS (
  SELECT realtor_id, count(*) AS n, sum(cost) AS revenue
  FROM deals
  WHERE date BETWEEN DATE '2023-05-01' AND DATE '2023-05-31'
  GROUP BY ALL
), posted AS (
  SELECT realtor_id, sum(salary) AS posted_pay
  FROM salary_postings
  WHERE year = 2023 AND month = 5
  GROUP BY ALL
), present AS (
  SELECT realtor_id, count(DISTINCT action_time::DATE) AS n
  FROM badge_events
  WHERE action_type = 1 AND action_time::DATE BETWEEN DATE '2023-05-01' AND DATE '2023-05-31'
  GROUP BY ALL
)
SELECT r.id AS realtor_id, coalesce(sold.n, 0) AS deal_count, revenue,
       0.03 * revenue + 15000 AS commission, 0.15 * revenue AS premium, posted_pay,
       coalesce(present.n, 0) AS days_present
FROM realtors r
LEFT JOIN sold ON sold.realtor_id = r.id
LEFT JOIN posted ON posted.realtor_id = r.id
LEFT JOIN present ON present.realtor_id = r.id
