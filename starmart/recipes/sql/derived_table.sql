SELECT line_count, count(*) AS order_count
FROM (SELECT count(*) AS line_count FROM order_items GROUP BY order_id)
GROUP BY line_count
