SELECT order_id, shipped_date FROM store_orders ORDER BY shipped_date, order_id
