WITH lost_brands AS (SELECT brand_id FROM brands WHERE brand_name = 'Ostrovane'),
lost_categories AS (SELECT category_id FROM categories WHERE category_name = 'Tandems'),
lost_customers AS (SELECT customer_id FROM customers WHERE state = 'QC'),
lost_stores AS (SELECT store_id FROM stores WHERE state = 'QZ'),
lost_products AS (
    SELECT product_id FROM products
    WHERE brand_id IN (FROM lost_brands) OR category_id IN (FROM lost_categories)
), lost_orders AS (
    SELECT order_id FROM store_orders
    WHERE customer_id IN (FROM lost_customers) OR store_id IN (FROM lost_stores)
)
SELECT 'brands' AS table_name, brand_id AS key_id, NULL::BIGINT AS second_id FROM lost_brands
UNION ALL SELECT 'categories', *, NULL FROM lost_categories
UNION ALL SELECT 'customers', *, NULL FROM lost_customers
UNION ALL SELECT 'stores', *, NULL FROM lost_stores
UNION ALL SELECT 'products', *, NULL FROM lost_products
UNION ALL SELECT 'store_orders', *, NULL FROM lost_orders
UNION ALL SELECT 'staffs', staff_id, NULL FROM staffs WHERE store_id IN (FROM lost_stores)
UNION ALL
SELECT 'order_items', order_id, item_id FROM order_items
WHERE order_id IN (FROM lost_orders) OR product_id IN (FROM lost_products)
UNION ALL
SELECT 'stocks', store_id, product_id FROM stocks
WHERE store_id IN (FROM lost_stores) OR product_id IN (FROM lost_products)
