SELECT * FROM store_orders WHERE shipped_date IS NULL AND customer_id IS NOT NULL
