-- uses: delivered, tokens
WITH winners AS (
    SELECT DISTINCT ON (r.transaction_id) r.*, cents, customer_token
    FROM delivered JOIN tokens ON customer = r.customer_id
    WHERE stage = 'valid' AND cents > 0
    ORDER BY source_file DESC, line_no DESC
)
SELECT * FROM transaction_events ANTI JOIN winners USING (transaction_id)
UNION ALL BY NAME
SELECT w.* EXCLUDE (customer_id, amount, cents, is_fraud), cents AS amount,
    coalesce(is_fraud, label)::SMALLINT AS label,
    coalesce(created_at, TIMESTAMPTZ '2026-05-01 00:00:00+00') AS created_at
FROM winners AS w LEFT JOIN transaction_events USING (transaction_id)
