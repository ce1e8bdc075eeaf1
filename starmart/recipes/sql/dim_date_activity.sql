SELECT *, (SELECT count(*) FROM store_orders WHERE order_date = date) AS order_count FROM ${dim_date}
