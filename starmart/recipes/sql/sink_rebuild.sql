SELECT stocks.*, (list_price::DECIMAL(24, 2) * quantity)::DECIMAL(38, 2) AS stock_value
FROM stocks LEFT JOIN products USING (product_id)
