SELECT order_id, (DATE '2021-06-23' - order_date)::INT AS age_in_days FROM store_orders
