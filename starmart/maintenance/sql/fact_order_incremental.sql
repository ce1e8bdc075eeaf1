WITH later AS ${orders_merge}
FROM (WITH store_orders AS (FROM later) FROM ${fact_order})
