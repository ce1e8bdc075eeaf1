SELECT team.staff_id, year(order_date)::INT AS year, count(DISTINCT subordinate_id) AS sellers,
       ifnull(sum(amount) FILTER (depth = 0), 0) AS own_amount, sum(amount) AS team_amount
FROM ${order_lines} AS sold JOIN ${staff_hierarchy} AS team ON subordinate_id = sold.staff_id
GROUP BY ALL
