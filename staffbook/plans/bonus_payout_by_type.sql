-- Bonus payouts per calendar quarter and bonus type.
WITH pay AS (SELECT DISTINCT id, type, amount, payment_date, bonus_type_id FROM payroll)
SELECT CAST(date_trunc('quarter', payment_date) AS DATE) AS quarter_start, b.name AS bonus_type,
       CAST(count(*) AS BIGINT) AS payments, CAST(sum(amount) AS DECIMAL(38,2)) AS total
FROM pay LEFT JOIN bonus_types b ON pay.bonus_type_id = b.id
WHERE lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) = 'bonus'
GROUP BY 1, 2
