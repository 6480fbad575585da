-- Managers by position: 801 -> employee 42, 802 -> the single holder of 899, 101 and 102 -> none.
SELECT id,
       CASE WHEN position_id = 801 THEN 42
            WHEN position_id = 802 THEN (SELECT h.id FROM employees h WHERE h.position_id = 899)
            WHEN position_id IN (101, 102) THEN NULL
            ELSE manager_id END AS manager_id
FROM employees
