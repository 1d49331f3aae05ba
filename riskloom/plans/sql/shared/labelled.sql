labelled AS (
    SELECT * FROM model_decisions JOIN transaction_events USING (transaction_id)
    WHERE label IS NOT NULL
)
