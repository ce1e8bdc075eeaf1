SELECT order_id, item_id, (list_price::DECIMAL(24, 2) * quantity)::DECIMAL(38, 2) AS amount
FROM order_items
