SELECT year(order_date)::INT AS year, quarter(order_date)::INT AS quarter, count(*) AS total_orders
FROM ${orders_with_lines}
WHERE order_date BETWEEN '2016-01-01' AND '2024-03-18'
GROUP BY ALL ORDER BY ALL
