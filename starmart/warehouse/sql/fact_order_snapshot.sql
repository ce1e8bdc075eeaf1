SELECT order_id, strftime(order_date, '%Y%m%d')::INT AS order_date_id,
       strftime(required_date, '%Y%m%d')::INT AS requirement_date_id,
       NULL::INT AS shipment_date_id, NULL::INT AS delivery_date_id,
       order_status, customer_id, staff_id, store_id, product_id,
       (DATE '2021-06-23' - order_date)::INT AS days_pending
FROM ${order_lines}
WHERE shipped_date IS NULL
