-- uses: file_health
SELECT source_file, total_rows, faulty AS invalid_rows, faulty / total_rows AS invalid_rate,
    100 * faulty <= total_rows AS passed, if(passed, total_rows - faulty, 0) AS released_rows
FROM file_health
