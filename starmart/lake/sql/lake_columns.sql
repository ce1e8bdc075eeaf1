-- The columns of till lines. A size is a width for text and an exclusive bound for numbers.
SELECT * FROM (VALUES
    ('customers', 1, 'customer_id', 'integer', 9223372036854775808, false),
    ('customers', 2, 'first_name', 'text', 255, true),
    ('customers', 3, 'last_name', 'text', 255, true),
    ('customers', 4, 'phone', 'text', 25, false),
    ('customers', 5, 'email', 'text', 255, true),
    ('customers', 6, 'street', 'text', 255, false),
    ('customers', 7, 'city', 'text', 50, false),
    ('customers', 8, 'state', 'text', 25, false),
    ('customers', 9, 'zip_code', 'text', 5, false),
    ('store_orders', 1, 'order_id', 'integer', 9223372036854775808, true),
    ('store_orders', 2, 'customer_id', 'integer', 9223372036854775808, false),
    ('store_orders', 3, 'order_status', 'integer', 32768, true),
    ('store_orders', 4, 'order_date', 'date', NULL, true),
    ('store_orders', 5, 'required_date', 'date', NULL, true),
    ('store_orders', 6, 'shipped_date', 'date', NULL, false),
    ('store_orders', 7, 'store_id', 'integer', 9223372036854775808, true),
    ('store_orders', 8, 'staff_id', 'integer', 9223372036854775808, true),
    ('order_items', 1, 'order_id', 'integer', 9223372036854775808, true),
    ('order_items', 2, 'item_id', 'integer', 9223372036854775808, true),
    ('order_items', 3, 'product_id', 'integer', 9223372036854775808, true),
    ('order_items', 4, 'quantity', 'integer', 2147483648, true),
    ('order_items', 5, 'list_price', 'decimal', 100000000, true),
    ('order_items', 6, 'discount', 'decimal', 100, true)
) AS declared (table_name, place, column_name, kind, size, is_required)
