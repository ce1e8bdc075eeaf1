WITH successors AS (
    SELECT subordinate_id, arg_min(staff_id, depth) AS successor_id, min(depth) AS steps_up
    FROM ${staff_hierarchy} JOIN staffs USING (staff_id)
    WHERE active <> 0
    GROUP BY ALL
)
SELECT staff_id, successor_id, steps_up,
       (SELECT count(*) FROM store_orders WHERE staff_id = leaver.staff_id) AS order_count,
       (SELECT count(*) FROM staffs WHERE manager_id = leaver.staff_id AND active <> 0)
           AS active_reports
FROM staffs AS leaver LEFT JOIN successors ON subordinate_id = staff_id
WHERE active = 0
