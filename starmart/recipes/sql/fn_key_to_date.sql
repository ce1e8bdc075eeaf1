SELECT strptime(lpad(shipment_date_id::VARCHAR, 8, '0'), '%Y%m%d')::DATE AS shipped_date,
       count(*) AS line_count
FROM ${fact_shipment} GROUP BY 1
