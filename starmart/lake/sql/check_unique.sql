WITH occurrences (table_name, key_id, item_id, from_lake) AS (
    SELECT table_name, field[1]::BIGINT, if(table_name = 'order_items', field[2], NULL)::BIGINT, true
    FROM ${lake_records}
    WHERE field[1] IS NOT NULL AND (table_name <> 'order_items' OR field[2] IS NOT NULL)
    UNION ALL SELECT 'customers', customer_id, NULL, false FROM customers
    UNION ALL SELECT 'store_orders', order_id, NULL, false FROM store_orders
    UNION ALL SELECT 'order_items', order_id, item_id, false FROM order_items
)
SELECT table_name, key_id, item_id,
       count(*) FILTER (NOT from_lake) AS source_rows, count(*) FILTER (from_lake) AS lake_rows
FROM occurrences
GROUP BY ALL HAVING count(*) > 1
