-- uses: all_records, scores
SELECT topic_partition, topic_offset, arrived.transaction_id, model_version,
    round(score, 6) AS risk_score,
    CASE WHEN score >= threshold THEN 'review' WHEN score < threshold THEN 'approve' END AS decision
FROM (
    SELECT DISTINCT ON (topic_partition, topic_offset) *
    FROM valid_messages
    LEFT JOIN promotions ON model_name = 'risk-scorer' AND promoted_at <= received_at
    ORDER BY recency
) AS arrived
LEFT JOIN scores USING (topic_partition, topic_offset, model_name, model_version)
