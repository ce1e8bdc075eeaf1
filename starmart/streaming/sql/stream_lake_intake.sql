SELECT file_name, count(*) FILTER (well_formed) AS accepted_lines,
       count(*) FILTER (NOT well_formed) AS rejected_lines, max(landed_on) AS last_landed_on
FROM ${split_lake_lines}
GROUP BY ALL
