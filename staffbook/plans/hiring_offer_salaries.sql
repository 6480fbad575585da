-- Expected starting salaries: log salary fitted on years since hiring, one slope for all, one level per position.
WITH staff AS (
    SELECT position_id, 2026 - year(hire_date) AS x, ln(CAST(salary AS DOUBLE)) AS y
    FROM employees WHERE dismiss_date IS NULL AND salary > 0 AND position_id IS NOT NULL
),
around AS (
    SELECT x - avg(x) OVER p AS dx, y - avg(y) OVER p AS dy, min(x) OVER p < max(x) OVER p AS varied
    FROM staff WINDOW p AS (PARTITION BY position_id)
),
slope AS (SELECT coalesce(sum(dx * dy) / sum(dx * dx), 0) AS b FROM around WHERE varied),
level AS (SELECT position_id, count(*) AS staff, exp(avg(y - b * x)) AS offer FROM staff, slope GROUP BY 1)
SELECT plan_id, position_id, coalesce(staff, 0) AS staff, salary AS planned_salary, offer,
       CAST(salary AS DOUBLE) / offer AS ratio
FROM hiring_plan LEFT JOIN level USING (position_id)
WHERE qty > 0
