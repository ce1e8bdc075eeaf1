-- One row per well-formed line, with its fitting values in order.
SELECT line_id, table_name, list(value ORDER BY place) AS field,
       count(*) FILTER (text <> '' AND value IS NULL)::INT AS unfit_fields,
       bool_or(text = '' AND is_required) AS is_incomplete
FROM ${lake_fields}
GROUP BY line_id, table_name
