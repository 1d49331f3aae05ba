-- uses: verdicts
SELECT transaction_id, coalesce(verdict, e.label) AS label, e.label AS previous_label, update_id,
    labeled_at
FROM transaction_events AS e LEFT JOIN verdicts USING (transaction_id)
