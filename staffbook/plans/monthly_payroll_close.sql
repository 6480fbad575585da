-- Salary and bonus runs keyed after the ledger maximum; no rows if either run fails.
WITH elig AS (
    SELECT e.*, c.pay_date FROM employees e JOIN pay_calendar c
      ON e.hire_date <= c.pay_date AND (e.dismiss_date IS NULL OR e.dismiss_date >= c.pay_date)
),
run AS (
    SELECT id AS employee_id, 'Salary' AS type, salary AS amount, pay_date AS payment_date, CAST(NULL AS BIGINT) AS bonus_type_id FROM elig
    UNION ALL
    SELECT id, 'Bonus', CAST(round(salary * bonus_percent / 100, 2) AS DECIMAL(18,2)), CAST(pay_date + INTERVAL 5 DAY AS DATE), 1 FROM elig
)
SELECT (SELECT max(id) FROM payroll) + row_number() OVER (ORDER BY payment_date, type, employee_id) AS id, *
FROM run WHERE NOT EXISTS (SELECT 1 FROM run WHERE amount IS NULL OR amount <= 0)
