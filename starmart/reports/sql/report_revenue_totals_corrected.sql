SELECT sum(amount) AS total_order_revenue,
       sum(discounted_amount) AS total_discounted_order_revenue,
       sum(amount) FILTER (shipped_date IS NOT NULL) AS total_shipment_revenue,
       sum(discounted_amount) FILTER (shipped_date IS NOT NULL) AS total_discounted_shipment_revenue
FROM ${order_lines}
