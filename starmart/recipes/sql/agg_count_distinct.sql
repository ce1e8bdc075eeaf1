SELECT count(DISTINCT customer_id) AS customers, count(DISTINCT staff_id) AS sellers,
       count(DISTINCT store_id) AS stores
FROM store_orders
