-- Each order line with its header and exact amounts.
SELECT *,
       list_price::DECIMAL(24, 2) * quantity AS amount,
       (list_price::DECIMAL(24, 2) - discount) * quantity AS discounted_amount
FROM store_orders JOIN order_items USING (order_id)
