SELECT count(*) AS total_orders, count(shipped_date) AS total_shipments,
       count(*) FILTER (shipped_date IS NULL) AS total_pending_orders
FROM ${orders_with_lines}
