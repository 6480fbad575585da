-- Effective dismissals per department, reason and quarter.
WITH known AS (
    SELECT l.* FROM dismissals l WHERE l.employee_id IN (SELECT id FROM employees)
),
eff AS (
    SELECT employee_id, arg_max(dismiss_date, id) AS dismiss_date, arg_max(reason_id, id) AS reason_id
    FROM known GROUP BY 1
)
SELECT d.name AS department_name, r.name AS reason,
       CAST(date_trunc('quarter', eff.dismiss_date) AS DATE) AS quarter_start,
       CAST(count(*) AS BIGINT) AS dismissed
FROM eff
JOIN employees e ON e.id = eff.employee_id
LEFT JOIN positions p ON e.position_id = p.id
LEFT JOIN departments d ON p.department_id = d.id
LEFT JOIN dismissal_reasons r ON r.id = eff.reason_id
GROUP BY 1, 2, 3
