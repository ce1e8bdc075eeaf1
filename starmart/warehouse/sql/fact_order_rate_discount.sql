SELECT * REPLACE (
    round(order_amount::DECIMAL(24, 2) * (1 - discount), 2)::DECIMAL(10, 2) AS discounted_order_amount
)
FROM ${fact_order}
