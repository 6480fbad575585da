-- Depth below the top manager and the top manager of every employee; chains into a cycle are flagged.
WITH RECURSIVE par AS (
    SELECT e.id, CASE WHEN m.id IS NOT NULL THEN e.manager_id END AS parent
    FROM employees e LEFT JOIN employees m ON m.id = e.manager_id
),
walk AS (
    SELECT id AS start, id AS cur, 0 AS depth, [id] AS path, false AS cyc FROM par
    UNION ALL
    SELECT w.start, p.parent, w.depth + 1, list_append(w.path, p.parent), list_contains(w.path, p.parent)
    FROM walk w JOIN par p ON p.id = w.cur
    WHERE p.parent IS NOT NULL AND NOT w.cyc
),
last AS (
    SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth, bool_or(cyc) AS cyc FROM walk GROUP BY start
)
SELECT start AS employee_id,
       CASE WHEN cyc THEN NULL ELSE CAST(depth AS INTEGER) END AS depth,
       CASE WHEN cyc THEN NULL ELSE cur END AS top_manager_id,
       cyc AS in_cycle
FROM last
