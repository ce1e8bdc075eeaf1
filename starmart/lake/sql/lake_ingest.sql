WITH records AS (
    SELECT *, field[1]::BIGINT AS key_id, if(table_name = 'order_items', field[2], NULL)::BIGINT AS item_id
    FROM ${lake_records}
), superseded AS (
    SELECT line_id FROM records
    WHERE unfit_fields = 0 AND NOT is_incomplete AND key_id IS NOT NULL
    QUALIFY line_id < max(line_id) OVER (PARTITION BY table_name, key_id, item_id)
)
SELECT line_id, table_name,
       CASE WHEN table_name NOT IN ('customers', 'store_orders', 'order_items') THEN 'unknown_table'
            WHEN field IS NULL THEN 'malformed'
            WHEN unfit_fields > 0 THEN 'unfit_value'
            WHEN is_incomplete THEN 'missing_value'
            WHEN line_id IN (FROM superseded) THEN 'superseded'
            ELSE 'loaded'
       END AS outcome
FROM lake_lines LEFT JOIN records USING (line_id, table_name)
