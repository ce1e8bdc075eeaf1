SELECT order_id, item_id,
       CASE WHEN order_date IS NULL THEN 'no_order'
            WHEN customer_id IS NULL THEN 'null_customer'
            WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer'
            WHEN staff_id NOT IN (SELECT staff_id FROM staffs) THEN 'unknown_staff'
            WHEN store_id NOT IN (SELECT store_id FROM stores) THEN 'unknown_store'
            WHEN product_id NOT IN (SELECT product_id FROM ${dim_product}) THEN 'unknown_product'
            WHEN least(order_date, required_date) < '2016-01-01'
                OR greatest(order_date, required_date) > '2024-03-18' THEN 'date_outside_calendar'
            WHEN greatest(abs(amount), abs(discounted_amount)) >= 100000000 THEN 'amount_overflow'
       END AS reason
FROM (SELECT order_id, item_id FROM order_items) LEFT JOIN ${order_lines} USING (order_id, item_id)
WHERE reason IS NOT NULL
