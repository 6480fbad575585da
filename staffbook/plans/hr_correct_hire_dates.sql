-- Hire dates overridden by an ordered rule list.
SELECT id,
       CASE WHEN position_id = 101 THEN DATE '2012-03-12'
            WHEN position_id = 102 AND first_name = 'Lidia' THEN DATE '2012-03-01'
            WHEN position_id = 102 THEN DATE '2013-01-15'
            ELSE hire_date END AS hire_date
FROM employees
