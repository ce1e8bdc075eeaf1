SELECT * FROM store_orders WHERE order_id IN (SELECT order_id FROM order_items)
