-- Employees after planned hires, logged dismissals and accepted salary changes, as of 2026-12-31.
WITH seats AS (
    SELECT plan_id, seat, position_id, start_date, salary
    FROM (SELECT *, unnest(range(1, qty + 1)) AS seat FROM hiring_plan WHERE qty > 0)
    WHERE salary IS NOT NULL AND position_id IN (SELECT id FROM positions)
),
staff AS (
    SELECT id, position_id, hire_date, salary, bonus_percent, dismiss_date, FALSE AS hired FROM employees
    UNION ALL
    SELECT (SELECT max(id) FROM employees) + row_number() OVER (ORDER BY plan_id, seat), position_id, start_date, salary, 20, NULL, TRUE
    FROM seats
),
logged AS (SELECT employee_id, arg_max(dismiss_date, id) AS day FROM dismissals GROUP BY 1),
ch AS (
    SELECT DISTINCT seq, employee_id, effective_date, salary, bonus_percent, position_id FROM salary_changes
    WHERE salary IS NOT NULL AND effective_date IS NOT NULL AND employee_id IN (SELECT id FROM staff)
      AND (position_id IS NULL OR position_id IN (SELECT id FROM positions))
      AND (bonus_percent IS NULL OR TRY_CAST(bonus_percent AS DECIMAL(5,2)) IS NOT NULL)
),
v AS (
    SELECT h.employee_id, h.date_from, h.salary, h.bonus_percent,
           CASE WHEN s.id IS NULL THEN h.position_id ELSE s.position_id END AS position_id, h.seq, 1 AS stored, h.id
    FROM salary_history h LEFT JOIN staff s ON s.id = h.employee_id
    UNION ALL
    SELECT id, hire_date, salary, bonus_percent, position_id, -1, 1, id FROM staff WHERE hired
    UNION ALL
    SELECT employee_id, effective_date, salary, bonus_percent, position_id, seq, 0, NULL FROM ch
),
cur AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY date_from DESC, seq DESC, stored DESC, id DESC) AS r
    FROM v WHERE date_from <= DATE '2026-12-31'
)
SELECT s.id, CASE WHEN c.r = 1 THEN c.position_id ELSE s.position_id END AS position_id, s.hire_date,
       CASE WHEN c.r = 1 THEN c.salary ELSE s.salary END AS salary,
       CASE WHEN c.r = 1 THEN c.bonus_percent ELSE s.bonus_percent END AS bonus_percent,
       CASE WHEN l.employee_id IS NULL THEN s.dismiss_date ELSE l.day END AS dismiss_date
FROM staff s LEFT JOIN cur c ON c.employee_id = s.id AND c.r = 1 LEFT JOIN logged l ON l.employee_id = s.id
