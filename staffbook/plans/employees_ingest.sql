-- Accepted employee rows under the column, uniqueness and reference rules.
SELECT e.*
FROM employees e
WHERE e.first_name IS NOT NULL AND e.last_name IS NOT NULL AND e.hire_date IS NOT NULL
  AND coalesce(length(e.first_name), 0) <= 50 AND coalesce(length(e.last_name), 0) <= 50
  AND coalesce(length(e.middle_name), 0) <= 50 AND coalesce(length(e.email), 0) <= 100
  AND (e.position_id IS NULL OR e.position_id IN (SELECT id FROM positions))
  AND (e.manager_id IS NULL OR e.manager_id IN (SELECT id FROM employees))
  AND NOT EXISTS (SELECT 1 FROM employees o WHERE o.email IS NOT DISTINCT FROM e.email AND o.id < e.id)
