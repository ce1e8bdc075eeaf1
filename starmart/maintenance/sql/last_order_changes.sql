SELECT order_id, customer_id, order_status, order_date, required_date, shipped_date, store_id, staff_id,
       change_id, is_deleted
FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
