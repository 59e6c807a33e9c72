SELECT year, month, min(salary) AS min_salary, max(salary) AS max_salary
FROM salary_postings
WHERE year IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
