-- uses: judged
bodies AS (
    SELECT *
    FROM scoring_requests LEFT JOIN json_records ON text = body LEFT JOIN judged USING (sent)
)
