-- Managers after the staff of those who left by 2026-08-01 went to the next one up the chain who is still there.
WITH RECURSIVE walk AS (
    SELECT id, manager_id AS at, [id] AS passed FROM employees WHERE dismiss_date IS NULL AND manager_id IS NOT NULL
    UNION ALL
    SELECT w.id, m.manager_id, list_append(w.passed, m.id)
    FROM walk w JOIN employees m ON m.id = w.at
    WHERE m.dismiss_date <= DATE '2026-08-01' AND NOT list_contains(list_append(w.passed, m.id), m.manager_id)
),
found AS (
    SELECT w.id, w.at FROM walk w JOIN employees m ON m.id = w.at
    WHERE m.dismiss_date IS NULL OR m.dismiss_date > DATE '2026-08-01'
),
now AS (
    SELECT e.id, e.manager_id AS stored, if(e.dismiss_date IS NULL, f.at, e.manager_id) AS manager_id
    FROM employees e LEFT JOIN found f ON f.id = e.id
)
SELECT id, manager_id, manager_id IS DISTINCT FROM stored AS changed FROM now
