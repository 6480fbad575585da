-- Every version's position from the employee's current position; unknown employees keep theirs.
SELECT h.id, h.employee_id, h.salary, h.bonus_percent, h.date_from, h.date_to,
       CASE WHEN e.id IS NOT NULL THEN e.position_id ELSE h.position_id END AS position_id, h.seq
FROM salary_history h LEFT JOIN employees e ON e.id = h.employee_id
