WITH later AS ${orders_merge}
FROM (WITH store_orders AS (FROM later) FROM ${fact_load})
WHERE table_name IN ('fact_order', 'fact_shipment')
UNION ALL
SELECT 'fact_order_snapshot', count(*), count(DISTINCT order_id), NULL, NULL
FROM ${order_snapshot_merge}
UNION ALL
SELECT 'fact_store_stock', count(*), NULL, sum(quantity)::BIGINT, NULL
FROM (FROM ${fact_store_stock} UNION ALL FROM ${stock_snapshot_backfill} WHERE date_id = 20210731)
