WITH history AS ${dim_customer_history}, totals AS (
    SELECT order_id, sum(list_price::DECIMAL(24, 2) * quantity) AS amount FROM order_items GROUP BY ALL
)
SELECT order_id, o.customer_id, order_date, amount, held.version, held.zip_code, held.state,
       newest.zip_code AS current_zip_code, newest.state AS current_state
FROM ${orders_merge} AS o
JOIN totals USING (order_id)
LEFT JOIN history AS held ON held.customer_id = o.customer_id
    AND (held.valid_from <= order_date) IS NOT FALSE AND (held.valid_to > order_date) IS NOT FALSE
LEFT JOIN history AS newest ON newest.customer_id = o.customer_id AND newest.valid_to IS NULL
