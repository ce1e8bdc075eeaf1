WITH days AS (SELECT DATE '2021-06-23' + range::INT AS day FROM range(39)),
readings AS (FROM stocks UNION ALL BY NAME FROM stock_counts)
SELECT strftime(day, '%Y%m%d')::INT AS date_id, store_id, product_id, quantity
FROM readings JOIN days ON counted_at IS NULL OR counted_at::DATE <= day
QUALIFY row_number() OVER (
    PARTITION BY day, store_id, product_id ORDER BY counted_at DESC NULLS LAST, count_id DESC) = 1
