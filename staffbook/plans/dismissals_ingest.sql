-- Dismissal-log rows with a known employee and reason.
SELECT * FROM dismissals
WHERE employee_id IN (SELECT id FROM employees) AND reason_id IN (SELECT id FROM dismissal_reasons)
