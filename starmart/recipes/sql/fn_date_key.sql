SELECT order_id, strftime(order_date, '%Y%m%d')::INT AS order_date_id FROM store_orders
