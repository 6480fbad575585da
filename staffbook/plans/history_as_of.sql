-- The version in force on 2026-03-31 per employee.
WITH c AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY date_from DESC, seq DESC, id DESC) AS rn
    FROM salary_history
    WHERE date_from <= DATE '2026-03-31' AND (date_to IS NULL OR DATE '2026-03-31' <= date_to)
)
SELECT employee_id, salary, bonus_percent, position_id, date_from FROM c WHERE rn = 1
