-- Dismissal-log rows for position 202 hired 2024-06-01..2025-01-01.
SELECT (SELECT max(id) FROM dismissals) + row_number() OVER (ORDER BY id) AS id,
       id AS employee_id, DATE '2026-09-15' AS dismiss_date,
       TIMESTAMP '2026-08-01 00:00:00' AS recorded_at, CAST(3 AS BIGINT) AS reason_id
FROM employees
WHERE position_id = 202 AND hire_date BETWEEN DATE '2024-06-01' AND DATE '2025-01-01'
