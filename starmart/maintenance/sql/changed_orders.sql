-- The changed orders that still exist, in their last state.
SELECT * EXCLUDE (change_id, is_deleted) FROM ${last_order_changes} WHERE NOT is_deleted
