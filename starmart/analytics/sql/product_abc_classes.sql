WITH sales AS (
    SELECT product_id, sum(amount) AS amount FROM ${order_lines} GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER ranking AS sales_rank, sum(amount) OVER ranking AS running,
           sum(amount) OVER () AS all_sales
    FROM sales WHERE amount > 0
    WINDOW ranking AS (ORDER BY amount DESC, product_id)
)
SELECT product_id, amount, sales_rank, running / all_sales AS cumulative_share,
       CASE WHEN (running - amount) * 100 < all_sales * 80 THEN 'A'
            WHEN (running - amount) * 100 < all_sales * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
