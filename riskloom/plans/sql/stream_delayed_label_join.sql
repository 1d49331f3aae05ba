-- uses: verdicts
SELECT request_id, update_id, transaction_id, model_version,
    if(decision = 'review', if(verdict = 1, 'caught', 'false_alarm'),
        if(verdict = 1, 'missed', 'cleared')) AS outcome,
    (epoch_us(labeled_at) - epoch_us(decided_at)) // 1000000 AS delay_seconds
FROM model_decisions JOIN counting_updates USING (transaction_id)
WHERE labeled_at BETWEEN decided_at AND decided_at + INTERVAL 720 HOUR
