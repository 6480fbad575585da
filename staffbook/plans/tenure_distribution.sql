-- Active headcount by department and seniority in years, as of 2026-08-01.
SELECT d.name AS department_name, CAST(2026 - year(e.hire_date) AS INTEGER) AS seniority_years,
       CAST(count(*) AS BIGINT) AS headcount
FROM employees e LEFT JOIN positions p ON e.position_id = p.id LEFT JOIN departments d ON p.department_id = d.id
WHERE e.dismiss_date IS NULL
GROUP BY 1, 2
