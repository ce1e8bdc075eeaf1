WITH last_counts AS (
    FROM stock_counts WHERE quantity IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id, product_id ORDER BY counted_at DESC, count_id DESC) = 1
), waiting AS (
    SELECT store_id, product_id, sum(quantity) AS units
    FROM ${order_lines} WHERE shipped_date IS NULL AND order_status IN (1, 2) GROUP BY ALL
)
SELECT store_id, product_id, counted_at, quantity, ifnull(units, 0)::BIGINT AS demand
FROM last_counts LEFT JOIN waiting USING (store_id, product_id)
WHERE quantity < demand
