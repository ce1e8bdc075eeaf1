WITH sales AS (
    SELECT store_id, year(order_date)::INT AS year, product_id,
           sum(quantity)::BIGINT AS units, sum(amount) AS amount
    FROM ${order_lines} GROUP BY ALL
)
SELECT store_id, year,
       row_number() OVER (PARTITION BY store_id, year ORDER BY amount DESC, product_id)::INT
           AS sales_rank,
       product_id, product_name, units, amount
FROM sales LEFT JOIN products USING (product_id)
QUALIFY sales_rank <= 10
