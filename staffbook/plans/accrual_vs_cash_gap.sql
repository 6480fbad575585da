-- Accrual-basis minus cash-basis Q2 2026 total per department.
WITH dept AS (
    SELECT e.id AS employee_id, d.name AS department_name
    FROM employees e
    JOIN positions p ON e.position_id = p.id
    JOIN departments d ON p.department_id = d.id
),
pay AS (
    SELECT DISTINCT id, employee_id, amount, payment_date FROM payroll
),
cash AS (
    SELECT department_name, CAST(trunc(sum(amount)) AS BIGINT) AS cash_total
    FROM pay JOIN dept USING (employee_id)
    WHERE payment_date BETWEEN DATE '2026-04-01' AND DATE '2026-06-30'
    GROUP BY 1
),
accrual AS (
    SELECT department_name, CAST(trunc(sum(amount)) AS BIGINT) AS accrual_total
    FROM pay JOIN dept USING (employee_id)
    WHERE payment_date BETWEEN DATE '2026-05-01' AND DATE '2026-07-31'
    GROUP BY 1
)
SELECT coalesce(c.department_name, a.department_name) AS department_name,
       c.cash_total, a.accrual_total, a.accrual_total - c.cash_total AS gap
FROM cash c FULL JOIN accrual a ON c.department_name = a.department_name
