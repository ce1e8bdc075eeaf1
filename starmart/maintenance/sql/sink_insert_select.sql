WITH extended AS (
    FROM store_orders
    UNION ALL
    FROM ${changed_orders} WHERE order_id NOT IN (SELECT order_id FROM store_orders)
)
FROM (WITH store_orders AS (FROM extended) FROM ${fact_order})
