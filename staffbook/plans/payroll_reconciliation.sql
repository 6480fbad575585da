-- Regular salary payments that differ from the salary in force on the pay day.
WITH pay AS (
    SELECT DISTINCT id, employee_id, payment_date, amount FROM payroll
    WHERE lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) = 'salary' AND day(payment_date) = 5
),
cand AS (
    SELECT p.id, h.salary,
           row_number() OVER (PARTITION BY p.id ORDER BY h.date_from DESC, h.seq DESC, h.id DESC) AS rn
    FROM pay p JOIN salary_history h ON h.employee_id = p.employee_id
     AND h.date_from <= p.payment_date AND (h.date_to IS NULL OR p.payment_date <= h.date_to)
),
x AS (
    SELECT p.*, c.salary AS expected FROM pay p LEFT JOIN cand c ON c.id = p.id AND c.rn = 1
)
SELECT id, employee_id, payment_date, amount, CAST(expected AS DECIMAL(18,2)) AS expected,
       CAST(amount - expected AS DECIMAL(19,2)) AS difference
FROM x WHERE amount IS NULL OR expected IS NULL OR amount <> expected
