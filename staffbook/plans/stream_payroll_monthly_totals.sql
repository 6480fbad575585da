-- Monthly totals over distinct payment ids.
WITH p AS (SELECT DISTINCT id, amount, payment_date FROM payroll)
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS pay_month, CAST(count(*) AS BIGINT) AS payments,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total
FROM p GROUP BY 1
