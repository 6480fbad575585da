-- Dense salary rank of active employees within their department.
SELECT e.id AS employee_id, d.name AS department_name, e.salary,
       CAST(dense_rank() OVER (PARTITION BY d.name ORDER BY e.salary DESC) AS INTEGER) AS pay_rank
FROM employees e JOIN positions p ON e.position_id = p.id JOIN departments d ON p.department_id = d.id
WHERE e.dismiss_date IS NULL AND e.salary IS NOT NULL
