-- Active employees whose manager is unknown or dismissed on or before 2026-08-01.
SELECT e.id AS employee_id, e.manager_id,
       CASE WHEN m.id IS NULL THEN 'manager_unknown' ELSE 'manager_dismissed' END AS issue
FROM employees e LEFT JOIN employees m ON m.id = e.manager_id
WHERE e.dismiss_date IS NULL AND e.manager_id IS NOT NULL AND e.manager_id <> e.id
  AND (m.id IS NULL OR m.dismiss_date <= DATE '2026-08-01')
