WITH sorted AS (
    SELECT store_id, year(order_date)::INT AS year, count(*) AS n,
           list_sort(list((shipped_date - order_date)::INT)) AS days,
           avg((shipped_date <= required_date)::INT) AS on_time_share
    FROM ${orders_with_lines} WHERE shipped_date IS NOT NULL GROUP BY ALL
)
SELECT store_id, year, n AS shipped_orders, days[(n + 1) // 2] AS median_days,
       days[(95 * n + 99) // 100] AS p95_days, on_time_share
FROM sorted
