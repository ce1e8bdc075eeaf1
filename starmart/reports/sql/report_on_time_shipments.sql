SELECT count(*) AS total_on_time_shipments FROM ${orders_with_lines} WHERE shipped_date >= required_date
