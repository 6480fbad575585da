-- The ledger with the position in force on each payment's date, else the employee's current one.
WITH pay AS (SELECT DISTINCT * FROM payroll),
held AS (
    SELECT p.id, h.position_id,
           row_number() OVER (PARTITION BY p.id ORDER BY h.date_from DESC, h.seq DESC, h.id DESC) AS rn
    FROM pay p JOIN salary_history h ON h.employee_id = p.employee_id
     AND h.date_from <= p.payment_date AND (h.date_to IS NULL OR p.payment_date <= h.date_to)
)
SELECT p.id, p.employee_id, p.type, p.amount, p.payment_date, p.bonus_type_id, coalesce(h.position_id, e.position_id) AS position_id
FROM pay p LEFT JOIN held h ON h.id = p.id AND h.rn = 1 LEFT JOIN employees e ON e.id = p.employee_id
