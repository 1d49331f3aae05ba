counting_updates AS (
    SELECT DISTINCT update_id, transaction_id, label AS verdict, labeled_at
    FROM label_updates
    WHERE transaction_id IS NOT NULL AND labeled_at IS NOT NULL AND label IN (0, 1)
),
verdicts AS (
    SELECT DISTINCT ON (transaction_id) * FROM counting_updates
    ORDER BY labeled_at DESC, update_id DESC
)
