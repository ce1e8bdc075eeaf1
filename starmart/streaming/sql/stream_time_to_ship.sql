SELECT order_id, min(changed_at) FILTER (order_status = 1) AS placed_at,
       min(changed_at) FILTER (shipped_date IS NOT NULL) AS shipped_at,
       (epoch_us(shipped_at) - epoch_us(placed_at)) / 3600e6 AS hours_to_ship
FROM order_changes WHERE NOT is_deleted
GROUP BY order_id HAVING hours_to_ship IS NOT NULL
