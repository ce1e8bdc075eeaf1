SELECT product_id, sum(list_price::DECIMAL(24, 2) * quantity) AS amount
FROM order_items GROUP BY product_id
