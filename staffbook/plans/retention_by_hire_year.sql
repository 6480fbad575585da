-- Per hire year and anniversary, employees who could reach it by 2026-08-01 and those who did.
WITH a AS (
    SELECT year(hire_date) AS hire_year, n AS years, dismiss_date, CAST(hire_date + to_years(CAST(n AS INTEGER)) AS DATE) AS day
    FROM employees, range(1, 200) t(n)
    WHERE hire_date + to_years(CAST(n AS INTEGER)) <= DATE '2026-08-01'
),
g AS (
    SELECT hire_year, years, count(*) AS reached, count(*) FILTER (dismiss_date IS NULL OR dismiss_date >= day) AS stayed
    FROM a GROUP BY 1, 2
)
SELECT CAST(hire_year AS INT) AS hire_year, CAST(years AS INT) AS years, reached, stayed,
       CAST((200 * stayed + reached) // (2 * reached) AS DECIMAL(10,0)) * 0.01 AS retention
FROM g
