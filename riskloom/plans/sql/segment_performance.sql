-- uses: labelled
SELECT dimension, segment, count(*) AS decisions, count(*) FILTER (label = 1) AS frauds,
    count(*) FILTER (decision = 'review') AS reviews,
    count(*) FILTER (decision = 'review' AND label = 1) / greatest(reviews, 1) AS "precision",
    count(*) FILTER (decision = 'review' AND label = 1) / greatest(frauds, 1) AS recall,
    coalesce((sum(label * mid_rank) - frauds * (frauds + 1) / 2)
        / nullif(frauds * (decisions - frauds), 0), 0.5) AS roc_auc
FROM (
    SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank
    FROM (
        SELECT *, unnest(['merchant_category', 'country', 'currency']) AS dimension,
            unnest([merchant_category, country, currency]) AS segment
        FROM labelled
        WHERE model_name = 'risk-scorer'
    )
    WINDOW upward AS (PARTITION BY dimension, segment ORDER BY risk_score)
)
GROUP BY dimension, segment
