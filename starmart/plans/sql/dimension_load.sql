WITH cells (table_name, id, texts) AS (
    SELECT 'dim_product', product_id, [product_name, brand_name, category_name] FROM ${dim_product}
    UNION ALL
    SELECT 'dim_customer', customer_id, [first_name, last_name, phone, email, street, zip_code, state]
    FROM ${dim_customer}
    UNION ALL
    SELECT 'dim_store', store_id, [store_name, phone, email, street, zip_code, city] FROM ${dim_store}
    UNION ALL
    SELECT 'dim_staff', staff_id,
           [first_name, last_name, phone, email, manager_first_name, manager_last_name]
    FROM ${dim_staff}
    UNION ALL
    SELECT 'dim_date', date_id, [day_name, month_name] FROM ${dim_date}
)
SELECT table_name, count(id) AS row_count, count(DISTINCT id) AS distinct_keys,
       ifnull(sum(len([text FOR text IN texts IF text = 'Unknown'])), 0)::BIGINT AS unknown_cells
FROM unnest(['dim_product', 'dim_customer', 'dim_store', 'dim_staff', 'dim_date']) AS names (table_name)
LEFT JOIN cells USING (table_name)
GROUP BY table_name
