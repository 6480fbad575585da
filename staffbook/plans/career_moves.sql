-- Moves between positions, with the middle length of the stay before and the middle raise (the lower one of two).
WITH steps AS (
    SELECT *, lag(position_id) OVER own AS old_position, lag(salary) OVER own AS old_salary
    FROM salary_history WHERE position_id IS NOT NULL
    WINDOW own AS (PARTITION BY employee_id ORDER BY date_from, seq, id)
),
stays AS (
    SELECT *, lag(date_from) OVER (PARTITION BY employee_id ORDER BY date_from, seq, id) AS since
    FROM steps WHERE old_position IS DISTINCT FROM position_id
)
SELECT old_position AS from_position_id, position_id AS to_position_id, count(*) AS moves,
       CAST(list_sort(list(date_from - since))[CAST(ceil(count(*) / 2) AS BIGINT)] AS INTEGER) AS median_days,
       list_sort(list(salary - old_salary))[CAST(ceil(count(*) / 2) AS BIGINT)] AS median_raise
FROM stays WHERE old_position IS NOT NULL
GROUP BY 1, 2
