SELECT strftime(order_date, '%Y%m%d')::INT AS order_date_id,
       strftime(required_date, '%Y%m%d')::INT AS requirement_date_id,
       customer_id, staff_id, store_id, product_id, order_id, quantity, list_price,
       discount::DECIMAL(10, 2) AS discount, amount::DECIMAL(10, 2) AS order_amount,
       discounted_amount::DECIMAL(10, 2) AS discounted_order_amount
FROM ${order_lines}
