-- One open version per employee from the hire date (version ids are free to choose).
SELECT id AS employee_id, salary, CAST(bonus_percent AS DECIMAL(5,2)) AS bonus_percent, hire_date AS date_from,
       CAST(NULL AS DATE) AS date_to, position_id, CAST(-1 AS BIGINT) AS seq
FROM employees
