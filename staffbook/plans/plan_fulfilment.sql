-- Hiring plan against current staffing per planned position.
WITH plan AS (
    SELECT position_id, CAST(sum(CASE WHEN qty > 0 THEN qty ELSE 0 END) AS BIGINT) AS planned_seats
    FROM hiring_plan GROUP BY 1
)
SELECT plan.position_id, plan.planned_seats,
       CAST((SELECT count(*) FROM employees e WHERE e.position_id = plan.position_id AND e.dismiss_date IS NULL) AS BIGINT) AS active_holders,
       EXISTS (SELECT 1 FROM positions p WHERE p.id = plan.position_id) AS known_position
FROM plan
