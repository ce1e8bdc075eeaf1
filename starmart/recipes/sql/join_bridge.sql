SELECT team.staff_id, count(*) AS team_orders
FROM store_orders, ${staff_hierarchy} AS team
WHERE store_orders.staff_id = team.subordinate_id
GROUP BY team.staff_id
