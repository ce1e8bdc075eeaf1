SELECT customer_id, first_name, last_name,
       ifnull(phone, 'Unknown') AS phone, ifnull(email, 'Unknown') AS email,
       ifnull(street, 'Unknown') AS street, ifnull(zip_code, 'Unknown') AS zip_code,
       ifnull(state, 'Unknown') AS state
FROM customers
