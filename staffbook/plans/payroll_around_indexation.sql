-- Pay runs before a raise on 2026-10-01, a one-off bonus, and the runs after the raise; no rows if one is refused.
WITH raised AS (
    SELECT id, hire_date, dismiss_date, bonus_percent, salary AS old,
           CASE WHEN dismiss_date IS NOT NULL THEN salary WHEN id IN (2, 3) THEN 12000 WHEN id = 42 THEN 600
                ELSE salary + 200 * greatest(0, least(4, 2026 - year(hire_date))) END AS new
    FROM employees
),
due AS (
    SELECT id, pay_date, bonus_percent, CASE WHEN pay_date < DATE '2026-10-01' THEN 1 ELSE 4 END AS stage,
           CASE WHEN pay_date < DATE '2026-10-01' THEN old ELSE new END AS salary
    FROM raised JOIN pay_calendar ON hire_date <= pay_date AND (dismiss_date IS NULL OR dismiss_date >= pay_date)
),
run AS (
    SELECT stage, id AS employee_id, 'Salary' AS type, CAST(salary AS DECIMAL(18,2)) AS amount, pay_date AS payment_date, CAST(NULL AS BIGINT) AS bonus_type_id FROM due
    UNION ALL
    SELECT stage, id, 'Bonus', CAST(round(salary * bonus_percent / 100, 2) AS DECIMAL(18,2)), CAST(pay_date + INTERVAL 5 DAY AS DATE), 1 FROM due
    UNION ALL
    SELECT 2, 3, 'Bonus', 3000, DATE '2026-09-16', 3
)
SELECT (SELECT max(id) FROM payroll) + row_number() OVER (ORDER BY stage, payment_date, type, employee_id) AS id,
       employee_id, type, amount, payment_date, bonus_type_id
FROM run
WHERE NOT EXISTS (SELECT 1 FROM run WHERE amount IS NULL OR amount <= 0)
  AND EXISTS (SELECT 1 FROM employees WHERE id = 3) AND EXISTS (SELECT 1 FROM bonus_types WHERE id = 3)
