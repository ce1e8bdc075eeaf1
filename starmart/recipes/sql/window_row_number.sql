SELECT order_id, order_date, row_number() OVER (ORDER BY order_date, order_id) AS order_number
FROM store_orders
