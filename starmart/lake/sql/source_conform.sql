SELECT line_id, field IS NOT NULL AS well_formed,
       field[1]::BIGINT AS order_id, field[2]::BIGINT AS customer_id,
       field[3]::SMALLINT AS order_status, field[4]::DATE AS order_date,
       field[5]::DATE AS required_date, field[6]::DATE AS shipped_date,
       field[7]::BIGINT AS store_id, field[8]::BIGINT AS staff_id, unfit_fields
FROM lake_lines LEFT JOIN ${lake_records} USING (line_id, table_name)
WHERE table_name = 'store_orders'
