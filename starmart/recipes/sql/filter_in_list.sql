SELECT * FROM store_orders WHERE order_status IN (1, 2)
