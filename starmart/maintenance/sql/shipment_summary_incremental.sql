SELECT store_id, date_trunc('month', shipped_date)::DATE AS ship_month,
       count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units,
       sum(list_price::DECIMAL(24, 2) * quantity) AS amount
FROM ${orders_merge} JOIN order_items USING (order_id)
WHERE shipped_date IS NOT NULL
GROUP BY ALL
