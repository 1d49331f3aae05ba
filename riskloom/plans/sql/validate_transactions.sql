-- uses: delivered
SELECT source_file, line_no, stage, bad_fields FROM delivered
