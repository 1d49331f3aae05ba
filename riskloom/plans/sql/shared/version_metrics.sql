-- uses: labelled
version_metrics AS (
    SELECT model_name, model_version, count(*) AS decisions,
        count(*) FILTER (risk_score >= 0.5 AND label = 1) AS true_positive,
        count(*) FILTER (risk_score >= 0.5 AND label = 0) AS false_positive,
        count(*) FILTER (risk_score < 0.5 AND label = 0) AS true_negative,
        count(*) FILTER (risk_score < 0.5 AND label = 1) AS false_negative,
        (true_positive + true_negative) / decisions AS accuracy,
        true_positive / greatest(true_positive + false_positive, 1) AS "precision",
        true_positive / greatest(true_positive + false_negative, 1) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        coalesce(sum(label * beaten) / nullif(sum(label) * sum(1 - label), 0), 0.5) AS roc_auc
    FROM (
        SELECT *, sum(1 - label) OVER (PARTITION BY model_name, model_version
            ORDER BY risk_score, decided_at, request_id) AS beaten
        FROM labelled
    )
    GROUP BY model_name, model_version
)
