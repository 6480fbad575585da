-- Monthly bonus run five days after each pay date; no rows if any amount is missing or not positive.
WITH run AS (
    SELECT e.id AS employee_id, 'Bonus' AS type, CAST(round(e.salary * e.bonus_percent / 100, 2) AS DECIMAL(18,2)) AS amount,
           CAST(c.pay_date + INTERVAL 5 DAY AS DATE) AS payment_date, CAST(1 AS BIGINT) AS bonus_type_id
    FROM employees e JOIN pay_calendar c
      ON e.hire_date <= c.pay_date AND (e.dismiss_date IS NULL OR e.dismiss_date >= c.pay_date)
)
SELECT * FROM run WHERE NOT EXISTS (SELECT 1 FROM run WHERE amount IS NULL OR amount <= 0)
