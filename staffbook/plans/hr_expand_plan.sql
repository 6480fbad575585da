-- One placeholder employee row per planned seat.
SELECT p.plan_id, CAST(s.seat AS INTEGER) AS seat, p.position_id,
       'Name_' || CAST(p.position_id AS VARCHAR) || '_' || CAST(s.seat AS VARCHAR) AS first_name,
       'Surname_' || CAST(s.seat AS VARCHAR) AS last_name,
       'staff_' || CAST(p.position_id AS VARCHAR) || '_' || CAST(s.seat AS VARCHAR) || '@company.example' AS email,
       p.salary, CAST(20.00 AS DECIMAL(18,2)) AS bonus_percent, p.start_date AS hire_date
FROM hiring_plan p, LATERAL (SELECT * FROM range(1, p.qty + 1) r(seat)) s
WHERE p.qty > 0
