-- Dismissal dates from the highest-id log row per employee.
WITH best AS (
    SELECT employee_id, arg_max(dismiss_date, id) AS logged FROM dismissals GROUP BY employee_id
)
SELECT e.id, CASE WHEN b.employee_id IS NOT NULL THEN b.logged ELSE e.dismiss_date END AS dismiss_date
FROM employees e LEFT JOIN best b ON b.employee_id = e.id
