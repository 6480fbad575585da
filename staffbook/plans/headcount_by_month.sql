-- Month-end headcount per department, 2025-01-31 through 2026-07-31.
WITH ends AS (
    SELECT CAST(last_day(DATE '2025-01-01' + INTERVAL (k) MONTH) AS DATE) AS month_end
    FROM range(0, 19) t(k)
),
dept AS (
    SELECT e.id AS employee_id, e.hire_date, e.dismiss_date, d.name AS department_name
    FROM employees e LEFT JOIN positions p ON e.position_id = p.id LEFT JOIN departments d ON p.department_id = d.id
)
SELECT month_end, department_name, CAST(count(*) AS BIGINT) AS headcount
FROM ends JOIN dept ON dept.hire_date <= ends.month_end
                   AND (dept.dismiss_date IS NULL OR dept.dismiss_date >= ends.month_end)
GROUP BY 1, 2
