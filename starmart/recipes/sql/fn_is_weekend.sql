SELECT order_id, isodow(order_date) > 5 AS is_weekend FROM store_orders
