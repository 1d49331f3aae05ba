-- uses: labelled
SELECT DISTINCT model_name, risk_score,
    (sum(label) OVER downward)::BIGINT AS true_positive,
    (sum(1 - label) OVER downward)::BIGINT AS false_positive,
    true_positive / greatest(frauds, 1) AS true_positive_rate,
    false_positive / greatest(others, 1) AS false_positive_rate,
    coalesce((sum(label * mid_rank) OVER (PARTITION BY model_name) - frauds * (frauds + 1) / 2)
        / nullif(frauds * others, 0), 0.5) AS roc_auc
FROM (
    SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank,
        sum(label) OVER (PARTITION BY model_name) AS frauds,
        sum(1 - label) OVER (PARTITION BY model_name) AS others
    FROM labelled
    WINDOW upward AS (PARTITION BY model_name ORDER BY risk_score)
)
WINDOW downward AS (PARTITION BY model_name ORDER BY risk_score DESC)
