-- Monthly payroll cost per department: distinct employees paid and exact total.
WITH pay AS (SELECT DISTINCT id, employee_id, amount, payment_date FROM payroll),
dept AS (
    SELECT e.id AS employee_id, d.name AS department_name
    FROM employees e JOIN positions p ON e.position_id = p.id JOIN departments d ON p.department_id = d.id
)
SELECT department_name, CAST(date_trunc('month', payment_date) AS DATE) AS pay_month,
       CAST(count(DISTINCT employee_id) AS BIGINT) AS staff_count,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total
FROM pay JOIN dept USING (employee_id)
GROUP BY 1, 2
