-- Differences between pay under the corrected and the stored salary history, per employee and kind.
WITH ch AS (
    SELECT DISTINCT c.seq, c.employee_id, c.effective_date, c.salary, c.bonus_percent
    FROM salary_changes c
    WHERE c.salary IS NOT NULL AND c.effective_date IS NOT NULL
      AND c.employee_id IN (SELECT id FROM employees)
      AND (c.position_id IS NULL OR c.position_id IN (SELECT id FROM positions))
      AND (c.bonus_percent IS NULL OR TRY_CAST(c.bonus_percent AS DECIMAL(5,2)) IS NOT NULL)
),
allv AS (
    SELECT id, employee_id, salary, bonus_percent, date_from, seq, 1 AS stored FROM salary_history
    UNION ALL
    SELECT NULL, employee_id, salary, CAST(bonus_percent AS DECIMAL(5,2)), effective_date, seq, 0 FROM ch
),
k AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id, date_from ORDER BY seq DESC, stored DESC, id DESC) AS rn
    FROM allv
),
corrected AS (
    SELECT employee_id, salary, bonus_percent, date_from, seq, id,
           lead(date_from) OVER (PARTITION BY employee_id ORDER BY date_from) - INTERVAL 1 DAY AS date_to
    FROM k WHERE rn = 1
),
days AS (
    SELECT DISTINCT employee_id, payment_date AS d FROM payroll
    WHERE lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) = 'salary' AND day(payment_date) = 5
      AND payment_date BETWEEN DATE '2025-01-05' AND DATE '2026-07-05' AND employee_id IN (SELECT id FROM employees)
),
new AS (
    SELECT p.employee_id, p.d, h.salary, round(h.salary * h.bonus_percent / 100, 2) AS bonus,
           row_number() OVER (PARTITION BY p.employee_id, p.d ORDER BY h.date_from DESC, h.seq DESC, h.id DESC) AS rn
    FROM days p JOIN corrected h ON h.employee_id = p.employee_id AND h.date_from <= p.d AND (h.date_to IS NULL OR p.d <= h.date_to)
),
old AS (
    SELECT p.employee_id, p.d, h.salary, round(h.salary * h.bonus_percent / 100, 2) AS bonus,
           row_number() OVER (PARTITION BY p.employee_id, p.d ORDER BY h.date_from DESC, h.seq DESC, h.id DESC) AS rn
    FROM days p JOIN salary_history h ON h.employee_id = p.employee_id AND h.date_from <= p.d AND (h.date_to IS NULL OR p.d <= h.date_to)
),
owed AS (
    SELECT n.employee_id, sum(n.salary - o.salary) AS salary, sum(coalesce(n.bonus - o.bonus, 0)) AS bonus
    FROM new n JOIN old o ON o.employee_id = n.employee_id AND o.d = n.d AND o.rn = 1
    WHERE n.rn = 1 GROUP BY 1
),
pay AS (
    SELECT employee_id, 'Bonus' AS type, bonus AS amount, 1 AS bonus_type_id FROM owed WHERE bonus > 0
    UNION ALL
    SELECT employee_id, 'Salary', salary, NULL FROM owed WHERE salary > 0
)
SELECT CAST((SELECT max(id) FROM payroll) + row_number() OVER (ORDER BY employee_id, type) AS BIGINT) AS id, employee_id, type,
       CAST(amount AS DECIMAL(18,2)) AS amount, DATE '2026-10-05' AS payment_date, CAST(bonus_type_id AS BIGINT) AS bonus_type_id
FROM pay
