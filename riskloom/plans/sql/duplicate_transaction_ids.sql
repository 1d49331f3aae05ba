-- uses: delivered
SELECT r.transaction_id AS transaction_id, count(*) AS raw_rows,
    count(DISTINCT source_file) AS files, count(DISTINCT r) AS variants,
    bool_or(r.transaction_id IN (SELECT e.transaction_id FROM transaction_events AS e))
        AS already_stored
FROM delivered
WHERE stage = 'valid'
GROUP BY 1
HAVING raw_rows > 1 OR already_stored
