SELECT customer_id, store_id FROM store_orders GROUP BY customer_id, store_id
