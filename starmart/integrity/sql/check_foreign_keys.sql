WITH declared (child_table, child_column) AS (
    SELECT 'staffs', unnest(['store_id', 'manager_id'])
    UNION ALL SELECT 'products', unnest(['brand_id', 'category_id'])
    UNION ALL SELECT 'store_orders', unnest(['customer_id', 'store_id', 'staff_id'])
    UNION ALL SELECT 'order_items', unnest(['order_id', 'product_id'])
    UNION ALL SELECT 'stocks', unnest(['store_id', 'product_id'])
), used (child_table, child_column, id) AS (
    SELECT 'staffs', name, value FROM (UNPIVOT staffs ON store_id, manager_id)
    UNION ALL SELECT 'products', name, value FROM (UNPIVOT products ON brand_id, category_id)
    UNION ALL
    SELECT 'store_orders', name, value FROM (UNPIVOT store_orders ON customer_id, store_id, staff_id)
    UNION ALL SELECT 'order_items', name, value FROM (UNPIVOT order_items ON order_id, product_id)
    UNION ALL SELECT 'stocks', name, value FROM (UNPIVOT stocks ON store_id, product_id)
), known (child_column, id, found) AS (
    SELECT 'store_id', store_id, true FROM stores
    UNION ALL SELECT unnest(['staff_id', 'manager_id']), staff_id, true FROM staffs
    UNION ALL SELECT 'brand_id', brand_id, true FROM brands
    UNION ALL SELECT 'category_id', category_id, true FROM categories
    UNION ALL SELECT 'customer_id', customer_id, true FROM customers
    UNION ALL SELECT 'order_id', order_id, true FROM store_orders
    UNION ALL SELECT 'product_id', product_id, true FROM products
)
SELECT child_table, child_column, count(id) AS checked_rows,
       count(id) FILTER (found IS NULL) AS orphan_rows,
       count(DISTINCT id) FILTER (found IS NULL) AS missing_keys
FROM declared LEFT JOIN used USING (child_table, child_column) LEFT JOIN known USING (child_column, id)
GROUP BY ALL
