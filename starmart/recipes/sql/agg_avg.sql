SELECT store_id, avg(shipped_date - order_date) AS mean_days FROM store_orders GROUP BY store_id
