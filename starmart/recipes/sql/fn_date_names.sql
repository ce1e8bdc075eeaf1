SELECT order_id, dayname(order_date) AS day_name, monthname(order_date) AS month_name FROM store_orders
