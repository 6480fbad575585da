-- Clean ledger: one row per id that passes every rule, type normalised.
WITH p AS (SELECT DISTINCT * FROM payroll),
n AS (
    SELECT *, CASE lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) WHEN 'salary' THEN 'Salary' WHEN 'bonus' THEN 'Bonus' END AS norm
    FROM p
)
SELECT id, employee_id, norm AS type, amount, payment_date, bonus_type_id
FROM n
WHERE norm IS NOT NULL AND amount IS NOT NULL AND amount > 0 AND payment_date IS NOT NULL
  AND employee_id IN (SELECT id FROM employees)
  AND (bonus_type_id IS NULL OR bonus_type_id IN (SELECT id FROM bonus_types))
