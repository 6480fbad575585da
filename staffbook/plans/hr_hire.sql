-- New employees for the planned seats, ids after the current maximum in plan and seat order.
WITH seats AS (
    SELECT p.plan_id, s.seat, p.position_id, p.salary, p.start_date
    FROM hiring_plan p, LATERAL (SELECT * FROM range(1, p.qty + 1) r(seat)) s
    WHERE p.qty > 0
)
SELECT (SELECT max(id) FROM employees) + row_number() OVER (ORDER BY plan_id, seat) AS id,
       'Name_' || CAST(position_id AS VARCHAR) || '_' || CAST(seat AS VARCHAR) AS first_name,
       'Surname_' || CAST(seat AS VARCHAR) AS last_name,
       CAST(NULL AS VARCHAR) AS middle_name, CAST(NULL AS DATE) AS birthday,
       'staff_' || CAST(position_id AS VARCHAR) || '_' || CAST(seat AS VARCHAR) || '@company.example' AS email,
       position_id, CAST(NULL AS BIGINT) AS manager_id, start_date AS hire_date, salary,
       CAST(20.00 AS DECIMAL(18,2)) AS bonus_percent, CAST(NULL AS DATE) AS dismiss_date
FROM seats
