WITH compared AS (
    SELECT order_id,
           CASE WHEN was.order_id IS NULL THEN 'new' WHEN later.order_id IS NULL THEN 'deleted'
                ELSE 'changed' END AS drift,
           concat_ws(',',
               if(was.customer_id IS DISTINCT FROM later.customer_id, 'customer_id', NULL),
               if(was.order_date IS DISTINCT FROM later.order_date, 'order_date', NULL),
               if(was.required_date IS DISTINCT FROM later.required_date, 'required_date', NULL),
               if(was.shipped_date IS DISTINCT FROM later.shipped_date, 'shipped_date', NULL),
               if(was.store_id IS DISTINCT FROM later.store_id, 'store_id', NULL),
               if(was.staff_id IS DISTINCT FROM later.staff_id, 'staff_id', NULL)) AS differing
    FROM store_orders AS was FULL JOIN ${orders_merge} AS later USING (order_id)
)
SELECT order_id, drift, if(drift = 'changed', differing, NULL) AS changed_columns
FROM compared
WHERE differing <> '' AND order_id IN (SELECT order_id FROM order_items)
