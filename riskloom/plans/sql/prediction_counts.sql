SELECT model_version, decision, count(*) AS predictions,
    count(*) / sum(count(*)) OVER (PARTITION BY model_version) AS version_share,
    (sum(count(*)) OVER ())::BIGINT AS total_predictions
FROM model_decisions
GROUP BY model_version, decision
