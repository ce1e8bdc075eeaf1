WITH shipped AS (
    SELECT store_id, product_id, sum(quantity) AS units
    FROM ${order_lines} WHERE shipped_date BETWEEN '2021-03-26' AND '2021-06-23' GROUP BY ALL
)
SELECT store_id, product_id, quantity AS stock_quantity, ifnull(units, 0)::BIGINT AS shipped_units,
       if(units > 0, quantity::BIGINT * 90 / units, NULL) AS days_of_cover
FROM stocks FULL JOIN shipped USING (store_id, product_id)
