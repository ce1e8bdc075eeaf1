-- One row per field of a well-formed line. value is its text if that fits the column.
SELECT line_id, table_name, place, column_name, is_required, fields[place] AS text,
       CASE kind
           WHEN 'integer' THEN regexp_full_match(text, '-?[0-9]+')
           WHEN 'decimal' THEN regexp_full_match(text, '-?[0-9]+(\.[0-9][0-9]?)?')
           WHEN 'date' THEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND text >= '0001' AND try_cast(text AS DATE) IS NOT NULL
           ELSE true
       END AS has_form,
       CASE kind
           WHEN 'integer' THEN try_cast(text AS HUGEINT) BETWEEN -size AND size - 1
           WHEN 'decimal' THEN abs(try_cast(text AS DECIMAL(30, 2))) < size
           WHEN 'text' THEN length(text) <= size
           ELSE true
       END IS TRUE AS has_size,
       if(text <> '' AND has_form AND has_size, text, NULL) AS value
FROM ${split_lake_lines} JOIN ${lake_columns} USING (table_name)
WHERE well_formed AND place <= len(fields)
