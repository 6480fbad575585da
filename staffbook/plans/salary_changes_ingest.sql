-- Clean change feed: one row per seq that can be applied.
SELECT DISTINCT c.*
FROM salary_changes c
WHERE c.salary IS NOT NULL AND c.effective_date IS NOT NULL
  AND c.employee_id IN (SELECT id FROM employees)
  AND (c.position_id IS NULL OR c.position_id IN (SELECT id FROM positions))
  AND (c.bonus_percent IS NULL OR TRY_CAST(c.bonus_percent AS DECIMAL(5,2)) IS NOT NULL)
