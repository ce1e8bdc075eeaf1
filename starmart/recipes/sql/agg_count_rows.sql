SELECT order_status, count(*) AS order_count FROM store_orders GROUP BY order_status
