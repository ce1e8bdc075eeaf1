SELECT sold.staff_id AS seller_id, count(*) AS order_count,
       (SELECT concat(first_name, ' ', last_name) FROM staffs WHERE staff_id = sold.staff_id) AS name
FROM store_orders AS sold
GROUP BY sold.staff_id
