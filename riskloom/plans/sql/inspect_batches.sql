-- uses: file_health
SELECT source_file, total_rows, total_rows - faulty AS valid_rows, faulty AS invalid_rows,
    faulty = 0 AS is_healthy, if(faulty = 0, 0, 2) AS exit_code, first_errors
FROM file_health
