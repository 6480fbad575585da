-- The five most recent distinct payments, ties by id.
SELECT DISTINCT id, employee_id, type, amount, payment_date, bonus_type_id
FROM payroll
ORDER BY payment_date DESC, id DESC
LIMIT 5
