-- Key values that are NULL or carried by more than one row, per keyed table.
SELECT 'departments' AS table_name, id AS key_value, count(*) AS row_count FROM departments GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'positions', id, count(*) FROM positions GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'employees', id, count(*) FROM employees GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'bonus_types', id, count(*) FROM bonus_types GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'payroll', id, count(*) FROM payroll GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'salary_history', id, count(*) FROM salary_history GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'dismissal_reasons', id, count(*) FROM dismissal_reasons GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'dismissals', id, count(*) FROM dismissals GROUP BY id HAVING id IS NULL OR count(*) > 1
