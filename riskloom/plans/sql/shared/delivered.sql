-- uses: judged
delivered AS (SELECT * FROM file_records JOIN judged USING (sent))
