-- uses: stored_records, scores
SELECT model_name, model_version, count(*) AS events, count(*) FILTER (flagged) AS reviews,
    count(*) FILTER (flagged AND label = 1) / greatest(reviews, 1) AS "precision",
    count(*) FILTER (flagged AND label = 1) / greatest(sum(label), 1) AS recall,
    coalesce((sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2)
        / nullif(sum(label) * sum(1 - label), 0), 0.5) AS roc_auc,
    roc_auc >= 0.65 AND recall >= 0.25 AS passes_gate
FROM (
    SELECT *, round(score, 6) >= 0.5 AS flagged,
        (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank
    FROM scores
    WHERE label IS NOT NULL AND utc >= '2026-04-01'
    WINDOW upward AS (PARTITION BY model_name, model_version ORDER BY round(score, 6))
)
GROUP BY model_name, model_version
