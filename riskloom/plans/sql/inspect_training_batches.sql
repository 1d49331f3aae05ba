-- uses: file_health
SELECT source_file, total_rows, total_rows - faulty - unlabelled_rows AS valid_rows,
    faulty + unlabelled_rows AS invalid_rows, unlabelled_rows, invalid_rows = 0 AS is_healthy,
    first_errors || if(unlabelled_rows > 0, [unlabelled_rows || ' rows are missing is_fraud'], [])
        AS errors
FROM file_health
