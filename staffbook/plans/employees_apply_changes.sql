-- Employees in line with the history after changes, as of 2026-08-01.
WITH ch AS (
    SELECT DISTINCT seq, employee_id, effective_date, salary, bonus_percent, position_id FROM salary_changes
    WHERE salary IS NOT NULL AND effective_date IS NOT NULL AND employee_id IN (SELECT id FROM employees)
),
allv AS (
    SELECT id, employee_id, salary, bonus_percent, date_from, position_id, seq, 1 AS stored FROM salary_history
    UNION ALL
    SELECT NULL, employee_id, salary, TRY_CAST(bonus_percent AS DECIMAL(5,2)), effective_date, position_id, seq, 0 FROM ch
),
k AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id, date_from ORDER BY seq DESC, stored DESC, id DESC) AS rn
    FROM allv
),
h AS (
    SELECT *, CAST(lead(date_from) OVER (PARTITION BY employee_id ORDER BY date_from) - INTERVAL 1 DAY AS DATE) AS date_to
    FROM k WHERE rn = 1
),
cur AS (
    SELECT employee_id, salary, bonus_percent, position_id,
           row_number() OVER (PARTITION BY employee_id ORDER BY date_from DESC, seq DESC) AS r
    FROM h WHERE date_from <= DATE '2026-08-01' AND (date_to IS NULL OR date_to >= DATE '2026-08-01')
)
SELECT e.id,
       CASE WHEN c.employee_id IS NULL THEN e.salary ELSE c.salary END AS salary,
       CASE WHEN c.employee_id IS NULL THEN e.bonus_percent ELSE CAST(c.bonus_percent AS DECIMAL(18,2)) END AS bonus_percent,
       CASE WHEN c.employee_id IS NULL THEN e.position_id ELSE c.position_id END AS position_id
FROM employees e LEFT JOIN cur c ON c.employee_id = e.id AND c.r = 1
