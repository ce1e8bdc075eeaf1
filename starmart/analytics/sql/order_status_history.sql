WITH starts AS (
    FROM (SELECT DISTINCT * FROM order_changes)
    QUALIFY is_deleted OR order_status IS DISTINCT FROM
        lag(if(is_deleted, NULL, order_status)) OVER (PARTITION BY order_id ORDER BY change_id)
)
SELECT change_id AS first_change_id, order_id, order_status, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY order_id ORDER BY change_id) AS valid_to
FROM starts
QUALIFY NOT is_deleted
