-- Monthly pay statement per employee.
WITH pay AS (SELECT DISTINCT id, employee_id, type, amount, payment_date FROM payroll)
SELECT employee_id, CAST(date_trunc('month', payment_date) AS DATE) AS pay_month,
       CAST(coalesce(sum(CASE WHEN lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) = 'salary' THEN amount END), 0) AS DECIMAL(38,2)) AS salary_amount,
       CAST(coalesce(sum(CASE WHEN lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) = 'bonus' THEN amount END), 0) AS DECIMAL(38,2)) AS bonus_amount,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total
FROM pay
GROUP BY 1, 2
