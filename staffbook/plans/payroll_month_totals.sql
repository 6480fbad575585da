-- Payments per employee and month, copies counted once.
SELECT employee_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(38,2)) AS total,
       min(payment_date) AS first_date, max(payment_date) AS last_date,
       CAST(date_trunc('month', payment_date) AS DATE) AS pay_month
FROM (SELECT DISTINCT id, employee_id, amount, payment_date FROM payroll) GROUP BY employee_id, pay_month
