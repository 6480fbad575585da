-- Salary history after applying the change feed (new version ids are free to choose above the maximum).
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
)
SELECT employee_id, salary, bonus_percent, date_from,
       CAST(lead(date_from) OVER (PARTITION BY employee_id ORDER BY date_from) - INTERVAL 1 DAY AS DATE) AS date_to,
       position_id, seq
FROM k WHERE rn = 1
