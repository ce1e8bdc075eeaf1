SELECT order_id, strftime(order_date, '%Y%m%d')::INT AS order_date_id,
       strftime(required_date, '%Y%m%d')::INT AS requirement_date_id,
       strftime(shipped_date, '%Y%m%d')::INT AS shipment_date_id, NULL::INT AS delivery_date_id,
       order_status, customer_id, staff_id, store_id, product_id,
       (ifnull(shipped_date, DATE '2021-07-31') - order_date)::INT AS days_pending
FROM ${orders_merge} JOIN order_items USING (order_id)
WHERE shipped_date IS NULL
   OR order_id NOT IN (SELECT order_id FROM store_orders WHERE shipped_date IS NOT NULL)
