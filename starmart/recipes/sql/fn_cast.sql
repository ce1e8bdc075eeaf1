SELECT order_id, item_id, product_id::VARCHAR AS product_code, quantity::BOOLEAN AS has_units,
       discount::DECIMAL(10, 2) AS discount,
       replace(order_date::VARCHAR, '-', '')::INT AS number_from_text,
       (left(order_date::VARCHAR, 8) || '01')::DATE AS date_from_text
FROM order_items JOIN store_orders USING (order_id)
