-- uses: stored_records, scores
SELECT transaction_id,
    row_number() OVER (PARTITION BY transaction_id ORDER BY terms[i] DESC, i)::INT AS reason_rank,
    names[i] AS feature, terms[i] AS contribution, round(score, 6) AS risk_score
FROM scores JOIN champions USING (model_name, model_version), published, range(1, 27) AS places (i)
WHERE model_name = 'risk-scorer' AND score >= threshold AND terms[i] > 0
QUALIFY reason_rank <= 3
