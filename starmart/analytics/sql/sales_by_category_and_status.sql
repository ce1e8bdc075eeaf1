SELECT category_name, order_status, count(DISTINCT order_id) AS order_count,
       count(*) AS line_count, sum(amount) AS amount
FROM ${order_lines} LEFT JOIN ${dim_product} USING (product_id)
GROUP BY ALL
