WITH store_orders AS ${changed_orders}
FROM ${fact_shipment}
