-- Accrual-basis pay per employee for Q2 2026 with company-wide quartiles and department share.
WITH pay AS (
    SELECT DISTINCT id, employee_id, amount, payment_date FROM payroll
),
labelled AS (
    SELECT employee_id, amount,
           CASE WHEN payment_date BETWEEN DATE '2026-02-01' AND DATE '2026-04-30' THEN 'Q1'
                WHEN payment_date BETWEEN DATE '2026-05-01' AND DATE '2026-07-31' THEN 'Q2'
                ELSE 'Other' END AS period
    FROM pay
),
per_emp AS (
    SELECT employee_id, period, sum(amount) AS t FROM labelled GROUP BY 1, 2
),
g AS (
    SELECT *, lag(t) OVER (PARTITION BY employee_id
                           ORDER BY CASE period WHEN 'Other' THEN 0 WHEN 'Q1' THEN 1 ELSE 2 END) AS prev
    FROM per_emp
),
mart AS (
    SELECT e.id AS employee_id,
           e.last_name || ' ' || e.first_name || ' ' || coalesce(e.middle_name, '') AS full_name,
           d.name AS department_name,
           p.name AS position_name,
           CAST(2026 - year(e.hire_date) AS INTEGER) AS seniority_years
    FROM employees e
    LEFT JOIN positions p ON e.position_id = p.id
    LEFT JOIN departments d ON p.department_id = d.id
),
q AS (
    SELECT g.employee_id, mart.full_name, mart.department_name, mart.position_name, mart.seniority_years,
           CAST(trunc(g.t) AS BIGINT) AS total, g.t, g.prev
    FROM g JOIN mart USING (employee_id)
    WHERE g.period = 'Q2' AND CAST(trunc(g.t) AS BIGINT) > 0
),
r AS (
    SELECT *,
           ntile(4) OVER (ORDER BY total DESC, employee_id ASC) AS tile,
           sum(total) OVER (PARTITION BY department_name) AS dept_total
    FROM q
)
SELECT employee_id, full_name, department_name, position_name, seniority_years, total,
       CASE WHEN CAST((prev) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST(sign(CAST((t - prev) * 100 AS HUGEINT)) * sign(CAST((prev) * 100 AS HUGEINT)) * ((200 * abs(CAST((t - prev) * 100 AS HUGEINT)) + abs(CAST((prev) * 100 AS HUGEINT))) // (2 * abs(CAST((prev) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS qoq_rate,
       CASE tile WHEN 1 THEN 'Top 25% (leaders)' WHEN 2 THEN 'Above average'
                 WHEN 3 THEN 'Below average' ELSE 'Budget group' END AS salary_segment,
       CASE WHEN CAST((dept_total) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST(sign(CAST((total) * 100 AS HUGEINT)) * sign(CAST((dept_total) * 100 AS HUGEINT)) * ((200 * abs(CAST((total) * 100 AS HUGEINT)) + abs(CAST((dept_total) * 100 AS HUGEINT))) // (2 * abs(CAST((dept_total) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS dept_budget_share
FROM r
ORDER BY department_name NULLS FIRST, total DESC, employee_id
