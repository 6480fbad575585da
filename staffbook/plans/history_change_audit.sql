-- The versions that applied changes opened and closed, how late each change was recorded, and its approval.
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
    SELECT *, CAST(lead(date_from) OVER w - INTERVAL 1 DAY AS DATE) AS date_to,
           lag(date_from) OVER w AS closed_from, lag(seq) OVER w AS closed_seq, lag(salary) OVER w AS closed_salary
    FROM k WHERE rn = 1 WINDOW w AS (PARTITION BY employee_id ORDER BY date_from)
),
c AS (SELECT DISTINCT seq, employee_id, effective_date, recorded_at FROM salary_changes)
SELECT h.seq, h.employee_id, h.date_from AS opened_from, h.date_to AS opened_to, h.salary AS opened_salary,
       closed_from, closed_seq, closed_salary, date_diff('day', c.effective_date, CAST(c.recorded_at AS DATE)) AS delay_days,
       approver_id, reason
FROM h JOIN c ON c.seq = h.seq AND c.employee_id = h.employee_id AND c.effective_date = h.date_from
LEFT JOIN change_approvals a ON a.seq = h.seq
