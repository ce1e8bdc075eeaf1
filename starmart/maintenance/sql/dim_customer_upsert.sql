WITH corrections AS (
    SELECT field[1]::BIGINT AS customer_id, [ifnull(value, 'Unknown') FOR value IN field] AS shown
    FROM ${lake_records}
    WHERE table_name = 'customers' AND unfit_fields = 0 AND NOT is_incomplete AND field[1] IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY customer_id)
)
SELECT * FROM ${dim_customer} WHERE customer_id NOT IN (SELECT customer_id FROM corrections)
UNION ALL
SELECT customer_id, shown[2], shown[3], shown[4], shown[5], shown[6], shown[9], shown[8] FROM corrections
