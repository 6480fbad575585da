-- Employee-months whose total pay moved by at least half on the previous month with payments.
WITH pay AS (SELECT DISTINCT id, employee_id, amount, payment_date FROM payroll),
m AS (
    SELECT employee_id, CAST(date_trunc('month', payment_date) AS DATE) AS pay_month,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total
    FROM pay GROUP BY 1, 2
),
g AS (
    SELECT *, lag(pay_month) OVER (PARTITION BY employee_id ORDER BY pay_month) AS previous_month,
              lag(total) OVER (PARTITION BY employee_id ORDER BY pay_month) AS previous_total
    FROM m
),
r AS (SELECT *, CASE WHEN CAST((previous_total) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST(sign(CAST((total - previous_total) * 100 AS HUGEINT)) * sign(CAST((previous_total) * 100 AS HUGEINT)) * ((200 * abs(CAST((total - previous_total) * 100 AS HUGEINT)) + abs(CAST((previous_total) * 100 AS HUGEINT))) // (2 * abs(CAST((previous_total) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS change_rate FROM g)
SELECT employee_id, pay_month, total, previous_month, previous_total, change_rate
FROM r WHERE abs(change_rate) >= 0.50
