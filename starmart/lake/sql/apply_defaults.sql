SELECT line_id, field[1]::BIGINT AS order_id, field[2]::BIGINT AS item_id,
       field[3]::BIGINT AS product_id, field[4]::INT AS quantity,
       field[5]::DECIMAL(10, 2) AS list_price,
       if(len(field) = 5, '0', field[6])::DECIMAL(4, 2) AS discount, len(field) = 5 AS defaulted
FROM ${lake_records}
WHERE table_name = 'order_items'
