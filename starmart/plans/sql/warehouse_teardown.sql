SELECT phase, table_name, if(stays, row_count, NULL) AS row_count, if(stays, row_count, 0) AS stored_rows
FROM (
    SELECT *, phase = 1 OR phase = 2 AND table_name <> 'dim_product' OR table_name = 'staff_hierarchy' AS stays
    FROM ${warehouse_full_load}, (VALUES (1), (2), (3)) AS phases(phase)
)
