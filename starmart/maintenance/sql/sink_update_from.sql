WITH last_counts AS (
    FROM stock_counts
    QUALIFY row_number() OVER (
        PARTITION BY store_id, product_id ORDER BY counted_at DESC, count_id DESC) = 1
)
SELECT store_id, product_id, if(count_id IS NULL, stocks.quantity, last_counts.quantity) AS quantity,
       count_id IS NOT NULL AS matched
FROM stocks LEFT JOIN last_counts USING (store_id, product_id)
