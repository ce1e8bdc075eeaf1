SELECT customer_id, coalesce(phone, 'Unknown') AS phone FROM customers
