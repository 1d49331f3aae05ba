-- uses: delivered
file_health AS (
    SELECT source_file, count(*) AS total_rows, count(*) FILTER (stage <> 'valid') AS faulty,
        count(*) FILTER (stage = 'valid' AND r.is_fraud IS NULL) AS unlabelled_rows,
        coalesce(list(format('row {}: {} {}', line_no, stage, array_to_string(bad_fields, ','))
            ORDER BY line_no) FILTER (stage <> 'valid'), [])[:20] AS first_errors
    FROM delivered
    GROUP BY source_file
)
