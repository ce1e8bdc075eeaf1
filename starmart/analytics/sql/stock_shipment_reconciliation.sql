WITH readings AS (
    SELECT store_id, product_id, DATE '2021-06-23' AS day, quantity FROM stocks WHERE quantity IS NOT NULL
    UNION ALL
    SELECT store_id, product_id, counted_at::DATE, arg_max(quantity, (counted_at, count_id))
    FROM stock_counts WHERE quantity IS NOT NULL AND counted_at::DATE > '2021-06-23' GROUP BY 1, 2, 3
), periods AS (
    SELECT store_id, product_id, lag(day) OVER shelf AS from_date, day AS to_date,
           lag(quantity) OVER shelf AS opening_quantity, quantity AS closing_quantity
    FROM readings WINDOW shelf AS (PARTITION BY store_id, product_id ORDER BY day)
), lines AS (
    FROM ${orders_merge} JOIN order_items USING (order_id)
)
SELECT *, shipped_units + closing_quantity - opening_quantity AS unexplained_units
FROM (
    SELECT p.*, ifnull(sum(l.quantity), 0)::BIGINT AS shipped_units
    FROM periods AS p LEFT JOIN lines AS l ON l.store_id = p.store_id AND l.product_id = p.product_id
        AND l.shipped_date > p.from_date AND l.shipped_date <= p.to_date
    WHERE from_date IS NOT NULL
    GROUP BY ALL
)
