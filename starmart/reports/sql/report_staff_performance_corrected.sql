SELECT staff_id, count(*) AS total_orders_handled,
       avg(shipped_date - order_date) AS avg_order_processing_time
FROM ${orders_with_lines}
GROUP BY ALL
