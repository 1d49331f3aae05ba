-- uses: judged
SELECT source_file, row_count, strlen(content) AS size_bytes, sha256(content) AS sha256
FROM (
    SELECT source_file, count(*) AS row_count,
        array_to_string(any_value(names), ',') || e'\r\n' || string_agg(array_to_string(
            [if(regexp_matches(cell, '[,"\r\n]'), '"' || replace(cell, '"', '""') || '"',
                coalesce(cell, '')) FOR cell IN sent], ',') || e'\r\n', '' ORDER BY line_no)
            AS content
    FROM file_records, record_fields
    GROUP BY source_file
)
