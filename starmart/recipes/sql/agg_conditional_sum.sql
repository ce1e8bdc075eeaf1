SELECT store_id,
       sum(CASE WHEN shipped_date > required_date THEN 1
                WHEN shipped_date IS NULL AND required_date < '2021-06-23' THEN 1
                ELSE 0 END)::BIGINT AS delayed
FROM store_orders GROUP BY store_id
