SELECT order_id, ((day(order_date) + 6) // 7)::INT AS week_of_month FROM store_orders
