-- Every order line is in two facts: the order fact, and either the shipment fact or the snapshot.
WITH uses AS (
    SELECT customer_id, staff_id, store_id, product_id, 2 AS fact_rows FROM ${order_lines}
    UNION ALL SELECT NULL, NULL, store_id, product_id, 1 FROM stocks
), known (name, value) AS (
    SELECT 'customer_id', customer_id FROM customers
    UNION ALL SELECT 'staff_id', staff_id FROM staffs
    UNION ALL SELECT 'store_id', store_id FROM stores
    UNION ALL SELECT 'product_id', product_id FROM ${dim_product}
)
SELECT 'dim_' || replace(name, '_id', '') AS dimension, value AS key_id,
       sum(fact_rows)::BIGINT AS fact_rows
FROM (UNPIVOT uses ON COLUMNS('_id')) ANTI JOIN known USING (name, value)
GROUP BY ALL
