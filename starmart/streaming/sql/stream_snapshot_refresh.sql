WITH shipments AS (FROM order_changes WHERE shipped_date IS NOT NULL AND NOT is_deleted)
FROM (WITH order_changes AS (FROM shipments) FROM ${fact_order_snapshot_refresh})
