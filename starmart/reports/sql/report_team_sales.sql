WITH members AS (
    SELECT subordinate_id AS staff_id FROM ${staff_hierarchy} AS bridge
    WHERE bridge.staff_id IN (SELECT staff_id FROM staffs WHERE first_name = 'Jannette')
)
SELECT concat(first_name, ' ', last_name) AS name, sum(amount) AS sales_amount
FROM ${order_lines} JOIN members USING (staff_id) JOIN staffs USING (staff_id)
WHERE order_date BETWEEN '2017-01-01' AND '2017-03-31'
GROUP BY staff_id, name
