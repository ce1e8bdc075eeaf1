SELECT * FROM ${fn_line_amount} ORDER BY amount DESC, order_id, item_id LIMIT 100
