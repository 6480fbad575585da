-- The employee mart as of 2026-08-01.
SELECT e.id AS employee_id,
       e.last_name || ' ' || e.first_name || ' ' || coalesce(e.middle_name, '') AS full_name,
       e.email,
       p.name AS position_name,
       d.name AS department_name,
       coalesce(m.last_name || ' ' || left(m.first_name, 1) || '.', 'Top management') AS manager_short_name,
       e.salary AS current_salary,
       e.bonus_percent,
       CAST(2026 - year(e.birthday) AS INTEGER) AS age,
       CAST(2026 - year(e.hire_date) AS INTEGER) AS seniority_years,
       e.hire_date,
       CASE WHEN e.dismiss_date IS NULL THEN 'Active' ELSE 'Dismissed' END AS status
FROM employees e
LEFT JOIN positions p ON e.position_id = p.id
LEFT JOIN departments d ON p.department_id = d.id
LEFT JOIN employees m ON e.manager_id = m.id
