SELECT order_id, week(order_date)::INT AS week_of_year FROM store_orders
