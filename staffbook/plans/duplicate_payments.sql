-- Different payment ids for the same employee, day, kind and amount.
WITH pay AS (
    SELECT DISTINCT id, employee_id, payment_date, lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS kind, amount
    FROM payroll WHERE amount IS NOT NULL
)
SELECT employee_id, payment_date, kind, amount, CAST(count(*) AS BIGINT) AS payments, min(id) AS first_id, max(id) AS last_id
FROM pay GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
