SELECT report_name, row_count, control_total::DECIMAL(38, 2) AS control_total
FROM (
    SELECT 'report_revenue_totals', count(*), sum(total_order_revenue) FROM ${report_revenue_totals}
    UNION ALL
    SELECT 'report_order_counts', count(*), sum(total_pending_orders)::BIGINT
    FROM ${report_order_counts}
    UNION ALL
    SELECT 'report_staff_performance', count(*), sum(total_orders_handled)::BIGINT
    FROM ${report_staff_performance}
    UNION ALL
    SELECT 'report_on_time_shipments', count(*), sum(total_on_time_shipments)::BIGINT
    FROM ${report_on_time_shipments}
    UNION ALL
    SELECT 'report_orders_by_year', count(*), sum(total_orders)::BIGINT FROM ${report_orders_by_year}
    UNION ALL
    SELECT 'report_orders_by_quarter', count(*), sum(total_orders)::BIGINT
    FROM ${report_orders_by_quarter}
    UNION ALL
    SELECT 'report_delayed_by_zip', count(*), sum(delayedShipmentsCount)::BIGINT
    FROM ${report_delayed_by_zip}
    UNION ALL
    SELECT 'report_team_sales', count(*), sum(sales_amount) FROM ${report_team_sales}
) AS totals (report_name, row_count, control_total)
