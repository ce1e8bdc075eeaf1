WITH shipped AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS partners
    FROM ${order_lines} WHERE shipped_date IS NOT NULL
)
SELECT sum(amount * partners) AS total_order_revenue,
       sum(discounted_amount * partners) AS total_discounted_order_revenue,
       total_order_revenue AS total_shipment_revenue,
       total_discounted_order_revenue AS total_discounted_shipment_revenue
FROM shipped
