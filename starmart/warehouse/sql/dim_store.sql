SELECT store_id, store_name, ifnull(phone, 'Unknown') AS phone, ifnull(email, 'Unknown') AS email,
       street, zip_code, city
FROM stores
