-- Non-positive amounts and texts longer than their declared size (code points).
SELECT DISTINCT 'payroll' AS table_name, 'amount_positive' AS rule, id AS row_id FROM payroll WHERE amount <= 0
UNION
SELECT DISTINCT 'employees', 'first_name_length', id FROM employees WHERE length(first_name) > 50
UNION
SELECT DISTINCT 'employees', 'last_name_length', id FROM employees WHERE length(last_name) > 50
UNION
SELECT DISTINCT 'employees', 'middle_name_length', id FROM employees WHERE length(middle_name) > 50
UNION
SELECT DISTINCT 'employees', 'email_length', id FROM employees WHERE length(email) > 100
UNION
SELECT DISTINCT 'departments', 'name_length', id FROM departments WHERE length(name) > 100
UNION
SELECT DISTINCT 'positions', 'name_length', id FROM positions WHERE length(name) > 100
UNION
SELECT DISTINCT 'dismissal_reasons', 'name_length', id FROM dismissal_reasons WHERE length(name) > 100
UNION
SELECT DISTINCT 'bonus_types', 'name_length', id FROM bonus_types WHERE length(name) > 50
UNION
SELECT DISTINCT 'payroll', 'type_length', id FROM payroll WHERE length(type) > 20
