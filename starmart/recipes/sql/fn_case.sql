SELECT order_id,
       CASE order_status WHEN 1 THEN 'pending' WHEN 2 THEN 'processing'
                         WHEN 3 THEN 'rejected' WHEN 4 THEN 'completed' END AS status,
       CASE WHEN shipped_date IS NULL THEN 'unshipped'
            WHEN shipped_date > required_date THEN 'late' ELSE 'on time' END AS punctuality
FROM store_orders
