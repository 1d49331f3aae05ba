-- uses: labelled
SELECT model_version, count(*) AS labeled_decisions,
    count(*) FILTER (decision = 'review' AND label = 1) / count(*) AS review_hit_rate,
    sum(label) / count(*) AS observed_fraud_rate
FROM labelled
WHERE event_time >= TIMESTAMPTZ '2026-04-24 00:00:00+00'
GROUP BY ALL
ORDER BY ALL
