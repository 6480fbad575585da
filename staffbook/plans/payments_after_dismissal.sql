-- Payments dated after the employee's dismissal date.
SELECT DISTINCT p.id, p.employee_id, p.payment_date, p.amount, e.dismiss_date
FROM payroll p JOIN employees e ON e.id = p.employee_id
WHERE e.dismiss_date IS NOT NULL AND e.dismiss_date < p.payment_date
