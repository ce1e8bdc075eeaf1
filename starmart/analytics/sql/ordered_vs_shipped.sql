WITH ordered AS (
    SELECT store_id, date_trunc('month', order_date)::DATE AS month_start, sum(amount) AS amount
    FROM ${order_lines} GROUP BY ALL
), shipped AS (
    SELECT store_id, date_trunc('month', shipped_date)::DATE AS month_start, sum(amount) AS amount
    FROM ${order_lines} WHERE shipped_date IS NOT NULL GROUP BY ALL
)
SELECT store_id, month_start,
       ifnull(ordered.amount, 0) AS ordered_amount, ifnull(shipped.amount, 0) AS shipped_amount,
       sum(ordered_amount - shipped_amount) OVER (PARTITION BY store_id ORDER BY month_start)
           AS outstanding_amount
FROM ordered FULL JOIN shipped USING (store_id, month_start)
