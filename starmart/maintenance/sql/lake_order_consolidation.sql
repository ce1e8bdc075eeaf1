WITH loaded AS (
    SELECT line_id FROM ${lake_ingest} WHERE outcome = 'loaded'
), till_orders AS (
    SELECT * EXCLUDE (line_id, well_formed, unfit_fields) FROM ${source_conform} SEMI JOIN loaded USING (line_id)
), till_items AS (
    SELECT * EXCLUDE (line_id, defaulted) FROM ${apply_defaults} SEMI JOIN loaded USING (line_id)
), merged_orders AS (
    FROM till_orders UNION ALL FROM store_orders ANTI JOIN till_orders USING (order_id)
), merged_items AS (
    SELECT *, order_id NOT IN (SELECT order_id FROM merged_orders)
              OR abs(list_price::DECIMAL(24, 2) * quantity) >= 100000000
              OR abs((list_price::DECIMAL(24, 2) - discount) * quantity) >= 100000000 AS is_held
    FROM (FROM till_items UNION ALL FROM order_items ANTI JOIN till_items USING (order_id, item_id))
)
SELECT *, false AS held FROM (
    WITH store_orders AS (FROM merged_orders), order_items AS (FROM merged_items WHERE NOT is_held)
    FROM ${fact_order}
)
UNION ALL BY NAME
SELECT product_id, order_id, quantity, list_price, discount, true AS held FROM merged_items WHERE is_held
