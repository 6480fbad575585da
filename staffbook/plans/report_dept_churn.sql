-- Lifetime churn by department of the current position.
WITH dept AS (
    SELECT e.id AS employee_id, e.dismiss_date, d.name AS department_name
    FROM employees e
    JOIN positions p ON e.position_id = p.id
    JOIN departments d ON p.department_id = d.id
),
agg AS (
    SELECT department_name, count(*) AS total_ever, count(dismiss_date) AS total_dismissed
    FROM dept GROUP BY 1
)
SELECT department_name,
       CAST(total_ever AS BIGINT) AS total_ever,
       CAST(total_dismissed AS BIGINT) AS total_dismissed,
       CASE WHEN CAST((total_ever) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST(sign(CAST((total_dismissed) * 100 AS HUGEINT)) * sign(CAST((total_ever) * 100 AS HUGEINT)) * ((200 * abs(CAST((total_dismissed) * 100 AS HUGEINT)) + abs(CAST((total_ever) * 100 AS HUGEINT))) // (2 * abs(CAST((total_ever) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS churn_rate
FROM agg
ORDER BY churn_rate DESC, department_name
