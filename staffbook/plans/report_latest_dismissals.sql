-- The five most recent dismissal-log rows, ties by id.
SELECT id, employee_id, dismiss_date, recorded_at, reason_id
FROM dismissals
ORDER BY dismiss_date DESC, id DESC
LIMIT 5
