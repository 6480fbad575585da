-- Everyone under each manager, by following the manager links of every employee.
WITH RECURSIVE under(manager_id, id) AS (
    SELECT manager_id, id FROM employees WHERE manager_id IN (SELECT id FROM employees)
    UNION
    SELECT m.manager_id, u.id FROM under u JOIN employees m ON m.id = u.manager_id
    WHERE m.manager_id IN (SELECT id FROM employees)
)
SELECT u.manager_id, count(*) AS staff, count(*) FILTER (e.dismiss_date IS NULL) AS active_staff,
       coalesce(sum(e.salary) FILTER (e.dismiss_date IS NULL), 0) AS salary_total
FROM under u JOIN employees e ON e.id = u.id
WHERE u.id <> u.manager_id GROUP BY 1
