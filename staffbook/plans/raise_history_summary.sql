-- Per employee: versions, first and current salary, raises and overall growth.
WITH h AS (
    SELECT *, lag(salary) OVER (PARTITION BY employee_id ORDER BY date_from, seq, id) AS prev_salary
    FROM salary_history
),
per AS (
    SELECT employee_id, count(*) AS versions,
           arg_min(salary, (date_from, seq, id)) AS first_salary,
           arg_max(salary, (date_from, seq, id)) AS current_salary,
           count(*) FILTER (WHERE salary > prev_salary) AS raises
    FROM h GROUP BY employee_id
)
SELECT employee_id, CAST(versions AS BIGINT) AS versions, first_salary, current_salary, CAST(raises AS BIGINT) AS raises,
       CASE WHEN CAST((first_salary) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST(sign(CAST((current_salary - first_salary) * 100 AS HUGEINT)) * sign(CAST((first_salary) * 100 AS HUGEINT)) * ((200 * abs(CAST((current_salary - first_salary) * 100 AS HUGEINT)) + abs(CAST((first_salary) * 100 AS HUGEINT))) // (2 * abs(CAST((first_salary) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS growth
FROM per
