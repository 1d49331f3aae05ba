-- uses: delivered
SELECT folder, stage, field, count(*) AS error_rows, count(DISTINCT source_file) AS files,
    count(*) / any_value(folder_rows) AS share, min(source_file) AS first_file,
    first(line_no ORDER BY source_file, line_no) AS first_line
FROM (SELECT *, count(*) OVER (PARTITION BY folder) AS folder_rows FROM delivered),
    unnest(bad_fields) AS faults (field)
GROUP BY folder, stage, field
