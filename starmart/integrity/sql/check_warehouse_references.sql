WITH declared (fact_table, fact_column) AS (
    SELECT fact, unnest(dates || ['customer_id', 'staff_id', 'store_id', 'product_id'])
    FROM (VALUES ('fact_order', ['order_date_id', 'requirement_date_id']),
                 ('fact_shipment', ['shipment_date_id']),
                 ('fact_order_snapshot', ['order_date_id', 'requirement_date_id', 'shipment_date_id'])
    ) AS line_facts (fact, dates)
    UNION ALL SELECT 'fact_store_stock', unnest(['date_id', 'store_id', 'product_id'])
), used (fact_table, fact_column, id) AS (
    SELECT 'fact_order', name, value FROM (UNPIVOT ${fact_order} ON COLUMNS('_id'))
    UNION ALL SELECT 'fact_shipment', name, value FROM (UNPIVOT ${fact_shipment} ON COLUMNS('_id'))
    UNION ALL
    SELECT 'fact_order_snapshot', name, value FROM (UNPIVOT ${fact_order_snapshot} ON COLUMNS('_id'))
    UNION ALL
    SELECT 'fact_store_stock', name, value FROM (UNPIVOT ${fact_store_stock} ON COLUMNS('_id'))
), known (fact_column, id, found) AS (
    SELECT unnest(['date_id', 'order_date_id', 'requirement_date_id', 'shipment_date_id']), date_id, true
    FROM ${dim_date}
    UNION ALL SELECT 'customer_id', customer_id, true FROM customers
    UNION ALL SELECT 'staff_id', staff_id, true FROM staffs
    UNION ALL SELECT 'store_id', store_id, true FROM stores
    UNION ALL SELECT 'product_id', product_id, true FROM ${dim_product}
)
SELECT fact_table, fact_column, count(id) AS checked_rows,
       count(id) FILTER (found IS NULL) AS orphan_rows,
       count(DISTINCT id) FILTER (found IS NULL) AS missing_keys
FROM declared LEFT JOIN used USING (fact_table, fact_column) LEFT JOIN known USING (fact_column, id)
GROUP BY ALL
