SELECT order_id, last_name, store_name
FROM store_orders LEFT JOIN customers USING (customer_id) LEFT JOIN stores USING (store_id)
