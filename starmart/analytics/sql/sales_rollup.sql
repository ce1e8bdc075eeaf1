SELECT (3 - bit_count(grouping(year, category_name, brand_name)))::INT AS level,
       year, category_name, brand_name, count(DISTINCT order_id) AS order_count,
       sum(amount) AS amount, sum(discounted_amount) AS discounted_amount
FROM (SELECT *, year(order_date)::INT AS year FROM ${order_lines})
LEFT JOIN ${dim_product} USING (product_id)
GROUP BY ROLLUP (year, category_name, brand_name)
HAVING count(*) > 0
