WITH lines AS ${order_lines}
SELECT name AS key_name, value AS key_value, count(*) AS approx_lines
FROM (UNPIVOT lines ON product_id, customer_id, store_id, staff_id)
GROUP BY ALL
HAVING count(*) * 100 >= (SELECT count(*) FROM lines)
