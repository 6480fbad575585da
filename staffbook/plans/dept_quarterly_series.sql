-- The cash report for every department and calendar quarter with payments.
WITH pay AS (
    SELECT DISTINCT id, employee_id, amount, payment_date FROM payroll
),
per_emp AS (
    SELECT employee_id, CAST(date_trunc('quarter', payment_date) AS DATE) AS period, sum(amount) AS t
    FROM pay GROUP BY 1, 2
),
dept AS (
    SELECT e.id AS employee_id, d.name AS department_name
    FROM employees e
    JOIN positions p ON e.position_id = p.id
    JOIN departments d ON p.department_id = d.id
),
tot AS (
    SELECT department_name, period, count(*) AS staff_count, sum(t) AS big_t
    FROM per_emp JOIN dept USING (employee_id)
    GROUP BY 1, 2
),
m AS (
    SELECT *, lag(big_t) OVER (PARTITION BY department_name ORDER BY period) AS prev,
           CAST(trunc(big_t) AS BIGINT) AS total
    FROM tot
),
s AS (
    SELECT *, sum(total) OVER (PARTITION BY period) AS all_total FROM m
)
SELECT department_name,
       period AS quarter_start,
       CAST(staff_count AS BIGINT) AS staff_count,
       total,
       CASE WHEN CAST((prev) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST(sign(CAST((big_t - prev) * 100 AS HUGEINT)) * sign(CAST((prev) * 100 AS HUGEINT)) * ((200 * abs(CAST((big_t - prev) * 100 AS HUGEINT)) + abs(CAST((prev) * 100 AS HUGEINT))) // (2 * abs(CAST((prev) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS qoq_rate,
       CAST(sign(CAST((big_t) * 100 AS HUGEINT)) * (abs(CAST((big_t) * 100 AS HUGEINT)) // (CAST(3 * staff_count AS HUGEINT) * 100)) AS BIGINT) AS avg_monthly,
       CASE WHEN CAST((all_total) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST(sign(CAST((total) * 100 AS HUGEINT)) * sign(CAST((all_total) * 100 AS HUGEINT)) * ((200 * abs(CAST((total) * 100 AS HUGEINT)) + abs(CAST((all_total) * 100 AS HUGEINT))) // (2 * abs(CAST((all_total) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS budget_share
FROM s
