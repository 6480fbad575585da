-- Non-NULL foreign keys without a parent row.
SELECT DISTINCT 'positions.department_id' AS rule, c.id AS child_id, c.department_id AS missing_value
FROM positions c WHERE c.department_id IS NOT NULL AND c.department_id NOT IN (SELECT id FROM departments WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'employees.position_id', c.id, c.position_id FROM employees c
WHERE c.position_id IS NOT NULL AND c.position_id NOT IN (SELECT id FROM positions WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'employees.manager_id', c.id, c.manager_id FROM employees c
WHERE c.manager_id IS NOT NULL AND c.manager_id NOT IN (SELECT id FROM employees WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'payroll.employee_id', c.id, c.employee_id FROM payroll c
WHERE c.employee_id IS NOT NULL AND c.employee_id NOT IN (SELECT id FROM employees WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'payroll.bonus_type_id', c.id, c.bonus_type_id FROM payroll c
WHERE c.bonus_type_id IS NOT NULL AND c.bonus_type_id NOT IN (SELECT id FROM bonus_types WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'salary_history.employee_id', c.id, c.employee_id FROM salary_history c
WHERE c.employee_id IS NOT NULL AND c.employee_id NOT IN (SELECT id FROM employees WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'dismissals.employee_id', c.id, c.employee_id FROM dismissals c
WHERE c.employee_id IS NOT NULL AND c.employee_id NOT IN (SELECT id FROM employees WHERE id IS NOT NULL)
UNION
SELECT DISTINCT 'dismissals.reason_id', c.id, c.reason_id FROM dismissals c
WHERE c.reason_id IS NOT NULL AND c.reason_id NOT IN (SELECT id FROM dismissal_reasons WHERE id IS NOT NULL)
