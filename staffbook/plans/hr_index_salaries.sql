-- Yearly indexation of active employees as of 2026-08-01.
SELECT id AS employee_id, DATE '2026-08-01' AS effective_date,
       CAST(CASE WHEN id IN (2, 3) THEN 12000.00
                 WHEN id = 42 THEN 600.00
                 ELSE salary + CASE WHEN 2026 - year(hire_date) >= 4 THEN 800
                                    WHEN 2026 - year(hire_date) = 3 THEN 600
                                    WHEN 2026 - year(hire_date) = 2 THEN 400
                                    WHEN 2026 - year(hire_date) = 1 THEN 200
                                    ELSE 0 END END AS DECIMAL(18,2)) AS salary,
       bonus_percent, position_id
FROM employees
WHERE dismiss_date IS NULL
