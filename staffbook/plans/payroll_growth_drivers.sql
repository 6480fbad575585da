-- Accrual payroll of Q1 and Q2 2026 per department and what explains the difference.
WITH p AS (
    SELECT DISTINCT id, employee_id, coalesce(amount, 0) AS amount,
           payment_date >= DATE '2026-05-01' AS late,
           lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) = 'salary' AS salary
    FROM payroll WHERE payment_date BETWEEN DATE '2026-02-01' AND DATE '2026-07-31'
),
e AS (
    SELECT employee_id, bool_or(NOT late) AS early_paid, bool_or(late) AS late_paid,
           sum(CASE WHEN late THEN 0 ELSE amount END) AS q1, sum(CASE WHEN late THEN amount ELSE 0 END) AS q2,
           sum(CASE WHEN NOT salary THEN 0 WHEN late THEN amount ELSE -amount END) AS moved
    FROM p GROUP BY 1
)
SELECT d.name AS department_name, sum(q1) AS q1_total, sum(q2) AS q2_total,
       sum(CASE WHEN NOT early_paid THEN q2 ELSE 0 END) AS joined,
       sum(CASE WHEN NOT late_paid THEN -q1 ELSE 0 END) AS departed,
       sum(CASE WHEN early_paid AND late_paid THEN moved ELSE 0 END) AS salary_change,
       sum(CASE WHEN early_paid AND late_paid THEN q2 - q1 - moved ELSE 0 END) AS other_change
FROM e JOIN employees x ON x.id = e.employee_id JOIN positions s ON s.id = x.position_id
       JOIN departments d ON d.id = s.department_id
GROUP BY 1
