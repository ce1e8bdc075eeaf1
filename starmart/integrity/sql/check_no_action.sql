WITH lost_stores AS (SELECT store_id FROM stores WHERE state = 'QB'),
lost_staff AS (SELECT staff_id FROM staffs WHERE active = 0 OR store_id IN (FROM lost_stores))
SELECT 'staffs' AS table_name, staff_id AS row_id, manager_id AS blocked_staff_id FROM staffs
WHERE staff_id NOT IN (FROM lost_staff) AND manager_id IN (FROM lost_staff)
UNION ALL
SELECT 'store_orders', order_id, staff_id FROM store_orders
WHERE store_id NOT IN (FROM lost_stores) AND staff_id IN (FROM lost_staff)
