SELECT order_id, item_id, quantity::BIGINT // 6 AS cartons, quantity - cartons * 6 AS loose
FROM order_items
