SELECT folder, count(*) AS row_count,
    sum(('0x' || left(sha256(array_to_string([coalesce(cell, chr(0)) FOR cell IN cells], chr(31))),
        15))::BIGINT)::VARCHAR AS fingerprint
FROM (
    SELECT folder, [*COLUMNS(* EXCLUDE (source_file, line_no, folder))] AS cells
    FROM raw_transactions
)
GROUP BY folder
