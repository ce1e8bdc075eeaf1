SELECT table_name, column_name, count(text) AS checked_values,
       count(*) FILTER (NOT has_form) AS unreadable,
       count(*) FILTER (has_form AND NOT has_size) AS out_of_bounds
FROM ${lake_columns} LEFT JOIN (FROM ${lake_fields} WHERE text <> '') USING (table_name, column_name)
GROUP BY ALL
