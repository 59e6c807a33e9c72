WITH pay AS (
  SELECT r.s_name, 0.03 * sum(s.cost) + 15000 AS salary
  FROM realtors r
  LEFT JOIN deals s ON s.realtor_id = r.id AND s.date BETWEEN DATE '2017-01-10' AND DATE '2018-02-10'
  GROUP BY ALL
)
SELECT *, false AS is_new FROM salary_postings
UNION ALL
SELECT id, 1::SMALLINT, 2017::SMALLINT, salary, true FROM realtors JOIN pay USING (s_name)
