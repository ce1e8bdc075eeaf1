SELECT customer_id, first_name || ' ' || last_name AS name FROM customers
