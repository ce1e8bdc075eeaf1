SELECT 'fact_order' AS table_name, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS total_quantity, sum(order_amount) AS total_amount
FROM ${fact_order}
UNION ALL
SELECT 'fact_shipment', count(*), count(DISTINCT order_id), sum(quantity)::BIGINT, sum(shipment_amount)
FROM ${fact_shipment}
UNION ALL
SELECT 'fact_store_stock', count(*), NULL, sum(quantity)::BIGINT, NULL FROM ${fact_store_stock}
UNION ALL
SELECT 'fact_order_snapshot', count(*), count(DISTINCT order_id), NULL, NULL FROM ${fact_order_snapshot}
