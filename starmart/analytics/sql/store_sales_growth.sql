WITH monthly AS (
    SELECT store_id, date_trunc('month', order_date)::DATE AS order_month, sum(amount) AS amount
    FROM ${order_lines} GROUP BY ALL
), shifted AS (
    SELECT store_id, (order_month + INTERVAL 1 YEAR)::DATE AS order_month, amount AS prior_year_amount
    FROM monthly
)
SELECT store_id, order_month, amount,
       sum(amount) OVER (PARTITION BY store_id, year(order_month) ORDER BY order_month) AS year_to_date,
       prior_year_amount, (amount - prior_year_amount) / nullif(prior_year_amount, 0) AS growth
FROM monthly LEFT JOIN shifted USING (store_id, order_month)
