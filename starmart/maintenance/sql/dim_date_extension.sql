WITH needed AS (
    SELECT unnest([order_date, required_date, shipped_date]) AS day
    FROM store_orders SEMI JOIN order_items USING (order_id)
    UNION ALL SELECT unnest([DATE '2016-01-01', DATE '2021-06-23', DATE '2024-03-18'])
), days AS (
    SELECT min(day) + unnest(range(max(day) - min(day) + 1))::INT AS date FROM needed
)
SELECT strftime(date, '%Y%m%d')::INT AS date_id, date, dayname(date) AS day_name,
       day(date)::INT AS day_of_month, ceil(day(date) / 7)::INT AS week_of_month,
       week(date)::INT AS week_of_year, month(date)::INT AS month, monthname(date) AS month_name,
       quarter(date)::INT AS quarter, year(date)::INT AS year, isodow(date) > 5 AS is_weekend
FROM days
