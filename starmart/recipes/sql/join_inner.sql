SELECT order_id, item_id, order_date, product_name
FROM order_items JOIN store_orders USING (order_id) JOIN products USING (product_id)
