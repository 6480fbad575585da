-- Monthly cost of the active staff at current rates per department: salaries and monthly bonuses.
WITH e AS (
    SELECT d.name AS department_name, e.salary,
           round(e.salary * coalesce(e.bonus_percent, 0) / 100, 2) AS bonus
    FROM employees e JOIN positions p ON e.position_id = p.id JOIN departments d ON p.department_id = d.id
    WHERE e.dismiss_date IS NULL AND e.salary IS NOT NULL
)
SELECT department_name, CAST(count(*) AS BIGINT) AS active_staff,
       CAST(sum(salary) AS DECIMAL(38,2)) AS salary_budget,
       CAST(sum(bonus) AS DECIMAL(38,2)) AS bonus_budget,
       CAST(sum(salary) + sum(bonus) AS DECIMAL(38,2)) AS total_budget
FROM e GROUP BY 1
