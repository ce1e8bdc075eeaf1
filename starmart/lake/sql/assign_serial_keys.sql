SELECT line_id,
       (SELECT ifnull(max(customer_id), 0) FROM customers) + row_number() OVER (ORDER BY line_id)
           AS customer_id,
       nullif(fields[5], '') AS email
FROM ${split_lake_lines}
WHERE table_name = 'customers' AND well_formed AND fields[1] = ''
