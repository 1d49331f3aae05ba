-- uses: all_records, delivered_periods, psi
SELECT grp.*, psi.psi, status, reference_rows, current_rows,
    (SELECT count(DISTINCT source_file) FROM delivered
        WHERE stage <> 'valid' AND folder IN ('reference', 'current')) AS files_refused,
    arg_max(status, exact) OVER () AS overall_status,
    if(overall_status = 'critical', 2, 0) AS exit_code
FROM psi
