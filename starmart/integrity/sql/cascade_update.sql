WITH ids (column_name, old_id, is_selected) AS (
    SELECT 'store_id', store_id, state = 'QB' FROM stores
    UNION ALL SELECT 'customer_id', customer_id, state = 'QC' FROM customers
    UNION ALL SELECT 'product_id', product_id, model_year = 2017 FROM products
    UNION ALL SELECT 'order_id', order_id, year(order_date) = 2016 FROM store_orders
), mapping AS (
    SELECT *, old_id + max(old_id) OVER kind - min(old_id) OVER kind + 1 AS new_id
    FROM ids WINDOW kind AS (PARTITION BY column_name)
), used (table_name, column_name, old_id) AS (
    SELECT 'stores', 'store_id', store_id FROM stores
    UNION ALL SELECT 'staffs', 'store_id', store_id FROM staffs
    UNION ALL SELECT 'customers', 'customer_id', customer_id FROM customers
    UNION ALL SELECT 'products', 'product_id', product_id FROM products
    UNION ALL
    SELECT 'store_orders', name, value FROM (UNPIVOT store_orders ON order_id, customer_id, store_id)
    UNION ALL SELECT 'order_items', name, value FROM (UNPIVOT order_items ON order_id, product_id)
    UNION ALL SELECT 'stocks', name, value FROM (UNPIVOT stocks ON store_id, product_id)
)
SELECT table_name, column_name, old_id, new_id, count(*) AS row_count
FROM used JOIN mapping USING (column_name, old_id)
WHERE is_selected
GROUP BY ALL
