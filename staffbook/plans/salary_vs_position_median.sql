-- Each active employee's salary against the ceil(n/2)-th smallest salary of the position.
WITH a AS (
    SELECT id AS employee_id, position_id, salary FROM employees
    WHERE dismiss_date IS NULL AND salary IS NOT NULL AND position_id IS NOT NULL
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY position_id ORDER BY salary) AS rn,
           count(*) OVER (PARTITION BY position_id) AS n
    FROM a
),
med AS (SELECT position_id, salary AS position_median FROM r WHERE rn = CAST(ceil(n / 2.0) AS BIGINT))
SELECT a.employee_id, a.position_id, a.salary, med.position_median,
       CASE WHEN CAST((med.position_median) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST(sign(CAST((a.salary) * 100 AS HUGEINT)) * sign(CAST((med.position_median) * 100 AS HUGEINT)) * ((200 * abs(CAST((a.salary) * 100 AS HUGEINT)) + abs(CAST((med.position_median) * 100 AS HUGEINT))) // (2 * abs(CAST((med.position_median) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS ratio
FROM a JOIN med USING (position_id)
