SELECT *, string_split(line_text, '|') AS fields,
       concat(table_name, '/', len(fields))
           IN ('customers/9', 'store_orders/8', 'order_items/6', 'order_items/5') AS well_formed
FROM lake_lines
