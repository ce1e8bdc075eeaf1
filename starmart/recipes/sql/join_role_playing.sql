SELECT order_id, due.day_name AS required_day, sent.day_name AS shipped_day
FROM store_orders
LEFT JOIN ${dim_date} AS due ON due.date = required_date
LEFT JOIN ${dim_date} AS sent ON sent.date = shipped_date
