WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS support
    FROM (SELECT DISTINCT order_id, product_id FROM order_items)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       a.support AS baskets_a, b.support AS baskets_b,
       together * (SELECT count(DISTINCT order_id) FROM baskets) / (baskets_a * baskets_b) AS lift
FROM baskets AS a JOIN baskets AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, baskets_a, baskets_b
HAVING together >= 3
