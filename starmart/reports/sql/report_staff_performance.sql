WITH weights AS (SELECT order_id, count(*) ** 2 AS weight FROM order_items GROUP BY ALL)
SELECT staff_id, count(*) AS total_orders_handled,
       sum((order_date - shipped_date) * weight)
           / sum(weight) FILTER (shipped_date IS NOT NULL) AS avg_order_processing_time
FROM store_orders JOIN weights USING (order_id)
GROUP BY ALL
