SELECT order_id, order_date + 30 AS payment_due FROM store_orders
