SELECT order_id, item_id,
       ((list_price::DECIMAL(24, 2) - discount) * quantity)::DECIMAL(38, 2) AS less_per_unit,
       round(list_price::DECIMAL(20, 2) * (1 - discount) * quantity, 2)::DECIMAL(38, 2) AS less_rate
FROM order_items
