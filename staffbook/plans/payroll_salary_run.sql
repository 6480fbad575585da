-- Salary run over the pay calendar; no rows if any amount is missing or not positive.
WITH run AS (
    SELECT e.id AS employee_id, 'Salary' AS type, e.salary AS amount, c.pay_date AS payment_date,
           CAST(NULL AS BIGINT) AS bonus_type_id
    FROM employees e JOIN pay_calendar c
      ON e.hire_date <= c.pay_date AND (e.dismiss_date IS NULL OR e.dismiss_date >= c.pay_date)
)
SELECT * FROM run WHERE NOT EXISTS (SELECT 1 FROM run WHERE amount IS NULL OR amount <= 0)
