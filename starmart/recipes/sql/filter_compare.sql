SELECT * FROM store_orders
WHERE order_status = 4 AND order_date <= required_date AND required_date < shipped_date
