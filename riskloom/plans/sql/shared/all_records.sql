-- uses: delivered, topic
-- The input of `featured`: stored events, valid messages, and the rows of files without a fault.
records AS (
    SELECT 'store' AS origin, * REPLACE (amount::DOUBLE AS amount) FROM transaction_events
    UNION ALL BY NAME SELECT 'topic' AS origin, * FROM valid_messages
    UNION ALL BY NAME SELECT 'files' AS origin, folder, r.* FROM delivered
    WHERE source_file NOT IN (SELECT source_file FROM delivered WHERE stage <> 'valid')
)
