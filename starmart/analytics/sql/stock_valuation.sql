WITH snapshots AS (
    SELECT *, date_trunc('month', strptime(date_id::VARCHAR, '%Y%m%d'))::DATE AS month_start
    FROM ${stock_snapshot_backfill}
), months AS (
    SELECT month_start, count(DISTINCT date_id) AS days, max(date_id) AS last_id
    FROM snapshots GROUP BY ALL
)
SELECT store_id, category_name, month_start,
       ifnull(sum(quantity), 0) / any_value(days) AS average_units,
       ifnull(sum(quantity) FILTER (date_id = last_id), 0)::BIGINT AS closing_units,
       sum(ifnull(quantity, 0) * list_price::DECIMAL(24, 2)) FILTER (date_id = last_id)
           AS closing_value,
       count(*) FILTER (date_id = last_id AND quantity IS NULL) AS unknown_shelves
FROM snapshots JOIN months USING (month_start) LEFT JOIN ${dim_product} USING (product_id)
GROUP BY store_id, category_name, month_start
