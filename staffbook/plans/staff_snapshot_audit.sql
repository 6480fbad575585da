-- Employee fields at 2026-08-01 00:00 that differ from the history in force the day before or the dismissal log.
WITH v AS (
    SELECT * FROM salary_history
    WHERE date_from <= DATE '2026-07-31' AND (date_to IS NULL OR date_to >= DATE '2026-07-31')
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY date_from DESC, seq DESC, id DESC) = 1
),
d AS (
    SELECT * FROM dismissals WHERE recorded_at < TIMESTAMP '2026-08-01'
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY id DESC) = 1
),
compared AS (
    SELECT e.id, 'salary' AS field, CAST(CAST(e.salary AS DECIMAL(18,2)) AS VARCHAR) AS ours,
           CAST(CAST(v.salary AS DECIMAL(18,2)) AS VARCHAR) AS theirs
    FROM employees e JOIN v ON v.employee_id = e.id
    UNION ALL
    SELECT e.id, 'bonus_percent', CAST(CAST(e.bonus_percent AS DECIMAL(18,2)) AS VARCHAR),
           CAST(CAST(v.bonus_percent AS DECIMAL(18,2)) AS VARCHAR)
    FROM employees e JOIN v ON v.employee_id = e.id
    UNION ALL
    SELECT e.id, 'position_id', CAST(e.position_id AS VARCHAR), CAST(v.position_id AS VARCHAR)
    FROM employees e JOIN v ON v.employee_id = e.id
    UNION ALL
    SELECT e.id, 'dismiss_date', CAST(e.dismiss_date AS VARCHAR), CAST(d.dismiss_date AS VARCHAR)
    FROM employees e LEFT JOIN d ON d.employee_id = e.id
)
SELECT id AS employee_id, field, ours AS snapshot_value, theirs AS logged_value
FROM compared WHERE ours IS DISTINCT FROM theirs
