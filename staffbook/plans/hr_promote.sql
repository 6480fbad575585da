-- Promotion of holders of 1402 with seniority above 2 years to 1403 at 6000.00.
SELECT id AS employee_id, DATE '2026-08-01' AS effective_date, CAST(6000.00 AS DECIMAL(18,2)) AS salary,
       bonus_percent, CAST(1403 AS BIGINT) AS position_id
FROM employees
WHERE position_id = 1402 AND 2026 - year(hire_date) > 2
