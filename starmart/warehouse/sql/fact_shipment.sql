SELECT strftime(shipped_date, '%Y%m%d')::INT AS shipment_date_id,
       customer_id, staff_id, store_id, product_id, order_id, quantity, list_price,
       discount::DECIMAL(10, 2) AS discount, amount::DECIMAL(10, 2) AS shipment_amount,
       discounted_amount::DECIMAL(10, 2) AS discounted_shipment_amount
FROM ${order_lines}
WHERE shipped_date IS NOT NULL
