WITH queue AS (
    SELECT order_id, item_id, store_id, product_id, quantity,
           sum(quantity) OVER (PARTITION BY store_id, product_id
                               ORDER BY required_date, order_id, item_id) - quantity AS ahead
    FROM ${order_lines}
    WHERE quantity > 0 AND shipped_date IS NULL AND order_status IN (1, 2)
)
SELECT order_id, item_id, store_id, product_id, queue.quantity,
       least(queue.quantity, greatest(ifnull(stocks.quantity, 0) - ahead, 0))::INT AS allocated,
       queue.quantity - allocated AS shortfall
FROM queue LEFT JOIN stocks USING (store_id, product_id)
