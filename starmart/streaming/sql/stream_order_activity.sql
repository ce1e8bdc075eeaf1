SELECT store_id, date_trunc('hour', changed_at) AS hour_start, count(*) AS change_count,
       count(*) FILTER (is_deleted) AS deleted_count,
       count(*) FILTER (NOT is_deleted AND order_status = 4) AS completed_count,
       count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_count
FROM (SELECT DISTINCT * FROM order_changes)
GROUP BY ALL
