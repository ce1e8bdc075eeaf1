SELECT order_id, item_id, year, quarter, is_weekend, store_name,
       seller.first_name || ' ' || seller.last_name AS staff_name, buyer.state AS customer_state,
       product_name, brand_name, category_name, quantity, amount::DECIMAL(38, 2) AS amount
FROM ${order_lines}
LEFT JOIN ${dim_date} ON date = order_date
LEFT JOIN ${dim_store} USING (store_id)
LEFT JOIN ${dim_staff} AS seller USING (staff_id)
LEFT JOIN ${dim_customer} AS buyer USING (customer_id)
LEFT JOIN ${dim_product} USING (product_id)
