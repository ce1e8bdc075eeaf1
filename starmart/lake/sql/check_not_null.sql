SELECT table_name, column_name, count(line_id) AS checked_rows,
       count(*) FILTER (fields[place] = '') AS null_rows
FROM ${lake_columns} LEFT JOIN (FROM ${split_lake_lines} WHERE well_formed) USING (table_name)
WHERE is_required
GROUP BY ALL
