-- uses: delivered, topic, bodies, tokens
WITH owned AS (
    SELECT table_name, transaction_id,
        customer_token IN (SELECT d.customer_token FROM deletion_requests AS d) AS removed
    FROM (
        SELECT table_name, r.transaction_id AS transaction_id, customer_token
        FROM (
            SELECT 'raw_transactions' AS table_name, r FROM delivered
            UNION ALL SELECT 'transaction_messages', r FROM topic
            UNION ALL SELECT 'scoring_requests', r FROM bodies
        ) LEFT JOIN tokens ON customer = r.customer_id
        UNION ALL
        SELECT 'transaction_events', transaction_id, customer_token FROM transaction_events
    )
),
dependent AS (
    SELECT *, transaction_id IN (SELECT owned.transaction_id FROM owned WHERE owned.removed)
    FROM (
        SELECT 'model_decisions', transaction_id FROM model_decisions
        UNION ALL SELECT 'label_updates', transaction_id FROM label_updates
    )
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (removed) AS rows_removed,
    rows_before - rows_removed AS rows_kept
FROM (SELECT * FROM owned UNION ALL SELECT * FROM dependent)
GROUP BY table_name
