-- Salary changes recorded more than 30 days after they took effect.
SELECT DISTINCT seq, employee_id, effective_date, recorded_at,
       CAST(CAST(recorded_at AS DATE) - effective_date AS INTEGER) AS delay_days
FROM salary_changes
WHERE CAST(recorded_at AS DATE) - effective_date > 30
