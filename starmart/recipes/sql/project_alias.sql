SELECT product_id, product_name AS "productName", list_price AS "unitPrice" FROM products
