-- Values held by more than one row under the three unique rules; NULLs form one group.
SELECT 'employees.email' AS rule, email AS repeated_value, count(*) AS row_count
FROM employees GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'salary_history.employee_date', CAST(employee_id AS VARCHAR) || '|' || strftime(date_from, '%Y-%m-%d'), count(*)
FROM salary_history GROUP BY employee_id, date_from HAVING count(*) > 1
UNION ALL
SELECT 'dismissal_reasons.name', name, count(*) FROM dismissal_reasons GROUP BY name HAVING count(*) > 1
