-- Broken salary histories: one row per employee and issue.
WITH h AS (
    SELECT h.*, lead(h.date_from) OVER (PARTITION BY h.employee_id ORDER BY h.date_from, h.id) AS nxt, e.hire_date
    FROM salary_history h LEFT JOIN employees e ON e.id = h.employee_id
),
per AS (
    SELECT employee_id,
           count(*) FILTER (WHERE date_to IS NULL) AS open_n,
           count(*) FILTER (WHERE nxt IS NOT NULL AND (date_to IS NULL OR date_to >= nxt)) AS overlap_n,
           count(*) FILTER (WHERE nxt IS NOT NULL AND date_to + INTERVAL 1 DAY < nxt) AS gap_n,
           count(*) FILTER (WHERE date_from < hire_date) AS before_n
    FROM h GROUP BY employee_id
)
SELECT employee_id, 'several_open' AS issue, CAST(open_n AS BIGINT) AS occurrences FROM per WHERE open_n > 1
UNION ALL SELECT employee_id, 'overlap', overlap_n FROM per WHERE overlap_n > 0
UNION ALL SELECT employee_id, 'gap', gap_n FROM per WHERE gap_n > 0
UNION ALL SELECT employee_id, 'no_open', 1 FROM per WHERE open_n = 0
UNION ALL SELECT employee_id, 'before_hire', before_n FROM per WHERE before_n > 0
UNION ALL SELECT DISTINCT id, 'no_history', 1 FROM employees WHERE id NOT IN (SELECT employee_id FROM salary_history)
