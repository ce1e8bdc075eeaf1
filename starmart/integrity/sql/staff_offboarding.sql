WITH replaced AS (
    SELECT staff_id AS leaver_id, successor_id FROM ${staff_handover} WHERE successor_id IS NOT NULL
), workload AS (
    SELECT ifnull(successor_id, staff_id) AS staff_id, count(*) AS orders
    FROM store_orders LEFT JOIN replaced ON staff_id = leaver_id
    GROUP BY 1
)
SELECT staff_id, active, ifnull(successor_id, manager_id) AS manager_id,
       ifnull(orders, 0) AS order_count
FROM staffs LEFT JOIN replaced ON manager_id = leaver_id LEFT JOIN workload USING (staff_id)
WHERE staff_id NOT IN (SELECT leaver_id FROM replaced)
