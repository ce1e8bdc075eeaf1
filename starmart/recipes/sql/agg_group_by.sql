SELECT store_id, year(order_date)::INT AS year, count(*) AS order_count FROM store_orders GROUP BY 1, 2
