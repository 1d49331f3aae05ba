-- uses: stored_records, scores
SELECT model_name, model_version, count(*) AS decisions, count(score) AS replayed,
    count(*) FILTER (abs(score - risk_score) > 1e-6) AS differing,
    count(*) FILTER ((score >= 0.5) <> (risk_score >= 0.5)) AS flipped,
    avg(abs(score - risk_score)) AS mean_abs_diff, max(abs(score - risk_score)) AS max_abs_diff
FROM model_decisions LEFT JOIN scores USING (transaction_id, model_name, model_version)
GROUP BY ALL
