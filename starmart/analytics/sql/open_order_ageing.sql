SELECT store_id, order_status,
       CASE WHEN age <= 7 THEN 'week' WHEN age <= 30 THEN 'month' WHEN age <= 90 THEN 'quarter'
            ELSE 'older' END AS age_band,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (required_date < '2021-06-23') AS overdue_count,
       sum(amount) AS amount, max(age)::INT AS max_days_pending
FROM (SELECT *, DATE '2021-06-23' - order_date AS age FROM ${order_lines})
WHERE shipped_date IS NULL
GROUP BY ALL
