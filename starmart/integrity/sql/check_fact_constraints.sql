WITH fact_rows (fact_table, nominal_key, whole_row, is_incomplete) AS (
    SELECT 'fact_order', [order_id], fact::VARCHAR, customer_id IS NULL FROM ${fact_order} AS fact
    UNION ALL
    SELECT 'fact_shipment', [order_id], fact::VARCHAR, customer_id IS NULL FROM ${fact_shipment} AS fact
    UNION ALL
    SELECT 'fact_order_snapshot', [order_id], fact::VARCHAR, customer_id IS NULL
    FROM ${fact_order_snapshot} AS fact
    UNION ALL
    SELECT 'fact_store_stock', [date_id, store_id, product_id], fact::VARCHAR, false
    FROM ${fact_store_stock} AS fact
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY fact_table, nominal_key) AS key_rows FROM fact_rows
)
SELECT fact_table, count(whole_row) AS row_count,
       count(DISTINCT nominal_key) FILTER (key_rows > 1) AS repeated_keys,
       row_count - count(DISTINCT nominal_key) AS surplus_rows,
       row_count - count(DISTINCT whole_row) AS identical_rows,
       count(*) FILTER (is_incomplete) AS null_required_rows
FROM unnest(['fact_order', 'fact_shipment', 'fact_order_snapshot', 'fact_store_stock'])
    AS names (fact_table)
LEFT JOIN counted USING (fact_table)
GROUP BY fact_table
