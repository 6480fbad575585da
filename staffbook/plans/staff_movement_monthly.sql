-- Headcount at each month's start and end per department, and the joiners, leavers and transfers between.
WITH ends AS (
    SELECT k, CAST(last_day(DATE '2024-12-01' + to_months(CAST(k AS INTEGER))) AS DATE) AS d FROM range(0, 20) t(k)
),
held AS (
    SELECT k, employee_id, position_id,
           row_number() OVER (PARTITION BY k, employee_id ORDER BY date_from DESC, seq DESC, id DESC) AS r
    FROM ends JOIN salary_history ON date_from <= d AND (date_to IS NULL OR date_to >= d)
),
there AS (
    SELECT ends.k, e.id, dep.name AS dept
    FROM ends JOIN employees e ON e.hire_date <= d AND (e.dismiss_date IS NULL OR e.dismiss_date >= d)
    LEFT JOIN held h ON h.k = ends.k AND h.employee_id = e.id AND h.r = 1
    LEFT JOIN positions p ON p.id = coalesce(h.position_id, e.position_id)
    LEFT JOIN departments dep ON dep.id = p.department_id
),
sides AS (
    SELECT b.k, b.dept, 0 AS opening, CAST(a.id IS NULL AS INT) AS joined,
           CAST(a.id IS NOT NULL AND a.dept IS DISTINCT FROM b.dept AS INT) AS moved_in, 0 AS departed, 0 AS moved_out, 1 AS closing
    FROM there b LEFT JOIN there a ON a.id = b.id AND a.k = b.k - 1 WHERE b.k > 0
    UNION ALL
    SELECT a.k + 1, a.dept, 1, 0, 0, CAST(b.id IS NULL AS INT), CAST(b.id IS NOT NULL AND a.dept IS DISTINCT FROM b.dept AS INT), 0
    FROM there a LEFT JOIN there b ON a.id = b.id AND a.k = b.k - 1 WHERE a.k < 19
)
SELECT d AS month_end, dept AS department_name, sum(opening) AS opening, sum(joined) AS joined, sum(moved_in) AS moved_in,
       sum(departed) AS departed, sum(moved_out) AS moved_out, sum(closing) AS closing
FROM sides JOIN ends USING (k) GROUP BY 1, 2
