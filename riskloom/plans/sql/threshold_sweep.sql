-- uses: labelled
SELECT model_name, k::INT AS threshold_pct, count(*) FILTER (risk_score >= k / 100) AS reviews,
    count(*) FILTER (risk_score >= k / 100 AND label = 1) AS frauds_caught,
    reviews / count(*) AS review_rate, frauds_caught / greatest(reviews, 1) AS "precision",
    frauds_caught / greatest(sum(label), 1) AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
    recall >= 0.25 AS meets_recall_gate
FROM labelled, range(101) AS steps (k)
GROUP BY model_name, k
