SELECT order_id, count(*) AS line_pairs, sum(order_amount) AS paired_order_amount
FROM ${fact_order} JOIN ${fact_shipment} USING (order_id)
GROUP BY order_id
