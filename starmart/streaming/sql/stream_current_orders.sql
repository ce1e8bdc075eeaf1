SELECT * FROM ${last_order_changes}
