-- One-row overview of headcount and payments.
SELECT
    (SELECT count(*) FROM employees WHERE dismiss_date IS NULL) AS active_count,
    (SELECT count(*) FROM employees WHERE dismiss_date IS NOT NULL) AS dismissed_count,
    (SELECT count(DISTINCT id) FROM payroll) AS payment_count,
    (SELECT min(payment_date) FROM payroll) AS first_payment_date,
    (SELECT max(payment_date) FROM payroll) AS last_payment_date
