-- uses: all_records, scores
SELECT topic_partition, topic_offset, transaction_id, event_time, round(score, 6) AS risk_score,
    if(score >= threshold, 'review', 'approve') AS decision, model_version
FROM scores JOIN champions USING (model_name, model_version)
WHERE origin = 'topic' AND model_name = 'risk-scorer'
