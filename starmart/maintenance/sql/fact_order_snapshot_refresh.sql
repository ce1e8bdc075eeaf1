WITH shipped AS (FROM ${changed_orders} WHERE shipped_date IS NOT NULL)
SELECT loaded.* REPLACE (
    strftime(shipped_date, '%Y%m%d')::INT AS shipment_date_id,
    ifnull(shipped.order_status, loaded.order_status) AS order_status,
    ifnull(DATE '2021-07-31' - order_date, days_pending)::INT AS days_pending
)
FROM ${fact_order_snapshot} AS loaded LEFT JOIN shipped ON shipped.order_id = loaded.order_id
