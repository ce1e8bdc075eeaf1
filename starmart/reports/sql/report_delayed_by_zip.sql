WITH dated AS (
    SELECT customer_id,
           if(required_date BETWEEN '2016-01-01' AND '2024-03-18', required_date, NULL) AS required,
           if(shipped_date BETWEEN '2016-01-01' AND '2024-03-18', shipped_date, NULL) AS shipped
    FROM ${orders_with_lines}
)
SELECT zip_code AS customerZipCode,
       count(*) FILTER (required < shipped OR shipped IS NULL AND required < '2021-06-23')
           AS delayedShipmentsCount,
       count(*) AS shipmentsCount
FROM dated LEFT JOIN ${dim_customer} USING (customer_id)
GROUP BY ALL
