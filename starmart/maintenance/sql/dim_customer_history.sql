WITH corrections AS (
    SELECT field[1]::BIGINT AS customer_id, line_id, landed_on,
           [ifnull(field[place], 'Unknown') FOR place IN [2, 3, 4, 5, 6, 9, 8]] AS shown
    FROM ${lake_records} JOIN lake_lines USING (line_id, table_name)
    WHERE table_name = 'customers' AND unfit_fields = 0 AND NOT is_incomplete
      AND field[1] IS NOT NULL
), states AS (
    SELECT customer_id, NULL::DATE AS day,
           [first_name, last_name, phone, email, street, zip_code, state] AS shown
    FROM ${dim_customer}
    UNION ALL
    SELECT customer_id, today.landed_on, arg_max(so_far.shown, so_far.line_id)
    FROM corrections AS today JOIN corrections AS so_far USING (customer_id)
    WHERE so_far.landed_on <= today.landed_on
    GROUP BY ALL
), versions AS (
    FROM states
    QUALIFY shown IS DISTINCT FROM lag(shown) OVER (PARTITION BY customer_id ORDER BY day NULLS FIRST)
)
SELECT customer_id, shown[1] AS first_name, shown[2] AS last_name, shown[3] AS phone,
       shown[4] AS email, shown[5] AS street, shown[6] AS zip_code, shown[7] AS state,
       (row_number() OVER in_time)::INT AS version, day AS valid_from,
       lead(day) OVER in_time AS valid_to
FROM versions
WINDOW in_time AS (PARTITION BY customer_id ORDER BY day NULLS FIRST)
