WITH counts (table_name, row_count, filled) AS (
    SELECT 'dim_product', count(*), [UNPACK(count(COLUMNS(*)))] FROM ${dim_product}
    UNION ALL SELECT 'dim_customer', count(*), [UNPACK(count(COLUMNS(*)))] FROM ${dim_customer}
    UNION ALL SELECT 'dim_store', count(*), [UNPACK(count(COLUMNS(*)))] FROM ${dim_store}
    UNION ALL SELECT 'dim_staff', count(*), [UNPACK(count(COLUMNS(*)))] FROM ${dim_staff}
    UNION ALL SELECT 'dim_date', count(*), [UNPACK(count(COLUMNS(*)))] FROM ${dim_date}
    UNION ALL SELECT 'staff_hierarchy', count(*), [UNPACK(count(COLUMNS(*)))] FROM ${staff_hierarchy}
    UNION ALL SELECT 'fact_order', count(*), [UNPACK(count(COLUMNS(*)))] FROM ${fact_order}
    UNION ALL SELECT 'fact_shipment', count(*), [UNPACK(count(COLUMNS(*)))] FROM ${fact_shipment}
    UNION ALL
    SELECT 'fact_store_stock', count(*), [UNPACK(count(COLUMNS(*)))] FROM ${fact_store_stock}
    UNION ALL
    SELECT 'fact_order_snapshot', count(*), [UNPACK(count(COLUMNS(*)))] FROM ${fact_order_snapshot}
)
SELECT table_name, row_count, (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells
FROM counts
