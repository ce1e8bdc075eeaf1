SELECT order_id, (shipped_date - order_date)::INT AS days_to_ship FROM store_orders
