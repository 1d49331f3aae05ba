-- uses: delivered
SELECT source_file, line_no, r.* FROM delivered
