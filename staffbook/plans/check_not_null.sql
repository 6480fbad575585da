-- NULL cells in mandatory columns.
SELECT DISTINCT 'departments' AS table_name, 'name' AS column_name, id AS row_id FROM departments WHERE name IS NULL
UNION
SELECT DISTINCT 'positions' AS table_name, 'name' AS column_name, id AS row_id FROM positions WHERE name IS NULL
UNION
SELECT DISTINCT 'positions' AS table_name, 'department_id' AS column_name, id AS row_id FROM positions WHERE department_id IS NULL
UNION
SELECT DISTINCT 'employees' AS table_name, 'first_name' AS column_name, id AS row_id FROM employees WHERE first_name IS NULL
UNION
SELECT DISTINCT 'employees' AS table_name, 'last_name' AS column_name, id AS row_id FROM employees WHERE last_name IS NULL
UNION
SELECT DISTINCT 'employees' AS table_name, 'hire_date' AS column_name, id AS row_id FROM employees WHERE hire_date IS NULL
UNION
SELECT DISTINCT 'payroll' AS table_name, 'employee_id' AS column_name, id AS row_id FROM payroll WHERE employee_id IS NULL
UNION
SELECT DISTINCT 'payroll' AS table_name, 'type' AS column_name, id AS row_id FROM payroll WHERE type IS NULL
UNION
SELECT DISTINCT 'payroll' AS table_name, 'amount' AS column_name, id AS row_id FROM payroll WHERE amount IS NULL
UNION
SELECT DISTINCT 'payroll' AS table_name, 'payment_date' AS column_name, id AS row_id FROM payroll WHERE payment_date IS NULL
UNION
SELECT DISTINCT 'salary_history' AS table_name, 'employee_id' AS column_name, id AS row_id FROM salary_history WHERE employee_id IS NULL
UNION
SELECT DISTINCT 'salary_history' AS table_name, 'salary' AS column_name, id AS row_id FROM salary_history WHERE salary IS NULL
UNION
SELECT DISTINCT 'salary_history' AS table_name, 'date_from' AS column_name, id AS row_id FROM salary_history WHERE date_from IS NULL
UNION
SELECT DISTINCT 'dismissals' AS table_name, 'employee_id' AS column_name, id AS row_id FROM dismissals WHERE employee_id IS NULL
UNION
SELECT DISTINCT 'dismissals' AS table_name, 'dismiss_date' AS column_name, id AS row_id FROM dismissals WHERE dismiss_date IS NULL
UNION
SELECT DISTINCT 'dismissals' AS table_name, 'recorded_at' AS column_name, id AS row_id FROM dismissals WHERE recorded_at IS NULL
UNION
SELECT DISTINCT 'dismissals' AS table_name, 'reason_id' AS column_name, id AS row_id FROM dismissals WHERE reason_id IS NULL
