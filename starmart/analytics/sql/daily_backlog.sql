WITH days AS (
    SELECT store_id,
           unnest(generate_series(DATE '2016-01-01', DATE '2021-06-23', INTERVAL 1 DAY))::DATE
               AS backlog_date
    FROM (SELECT DISTINCT store_id FROM store_orders)
), open_days AS (
    SELECT store_id, required_date,
           unnest(range(greatest(order_date, DATE '2016-01-01'),
                        least(shipped_date, DATE '2021-06-24'), INTERVAL 1 DAY))::DATE AS backlog_date
    FROM store_orders
)
SELECT store_id, backlog_date, count(required_date) AS open_orders,
       count(*) FILTER (required_date < backlog_date) AS overdue_orders
FROM days LEFT JOIN open_days USING (store_id, backlog_date)
GROUP BY ALL
