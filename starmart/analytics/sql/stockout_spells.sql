WITH counts AS (
    SELECT *, count(*) FILTER (quantity > 0) OVER shelf AS spell, row_number() OVER shelf AS place,
           lead(counted_at) OVER shelf AS next_at
    FROM (SELECT DISTINCT * FROM stock_counts WHERE quantity IS NOT NULL)
    WINDOW shelf AS (PARTITION BY store_id, product_id ORDER BY counted_at, count_id)
)
SELECT first(count_id ORDER BY place) AS first_count_id, store_id, product_id,
       min(counted_at) AS started_at, last(next_at ORDER BY place) AS ended_at, count(*) AS count_rows
FROM counts WHERE quantity <= 0
GROUP BY store_id, product_id, spell
