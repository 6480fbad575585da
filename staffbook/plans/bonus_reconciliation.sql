-- Monthly bonuses that differ from salary times bonus percent in force five days earlier.
WITH pay AS (
    SELECT DISTINCT id, employee_id, payment_date, amount, CAST(payment_date - INTERVAL 5 DAY AS DATE) AS d FROM payroll
    WHERE lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) = 'bonus' AND bonus_type_id = 1
),
cand AS (
    SELECT p.id, h.salary, h.bonus_percent,
           row_number() OVER (PARTITION BY p.id ORDER BY h.date_from DESC, h.seq DESC, h.id DESC) AS rn
    FROM pay p JOIN salary_history h ON h.employee_id = p.employee_id
     AND h.date_from <= p.d AND (h.date_to IS NULL OR p.d <= h.date_to)
),
x AS (
    SELECT p.*, round(c.salary * c.bonus_percent / 100, 2) AS expected
    FROM pay p LEFT JOIN cand c ON c.id = p.id AND c.rn = 1
)
SELECT id, employee_id, payment_date, amount, CAST(expected AS DECIMAL(18,2)) AS expected,
       CAST(amount - expected AS DECIMAL(19,2)) AS difference
FROM x WHERE amount IS NULL OR expected IS NULL OR amount <> expected
