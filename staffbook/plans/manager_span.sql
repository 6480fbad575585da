-- Direct reports per manager id, all and still active.
SELECT manager_id, CAST(count(*) AS BIGINT) AS direct_reports,
       CAST(count(*) FILTER (WHERE dismiss_date IS NULL) AS BIGINT) AS active_reports
FROM employees WHERE manager_id IS NOT NULL
GROUP BY 1
