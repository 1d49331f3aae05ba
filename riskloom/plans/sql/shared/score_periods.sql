served_scores AS (
    SELECT model_name AS grp, timezone('UTC', decided_at)::DATE AS side, risk_score AS value,
        decision
    FROM model_decisions
),
reference_values AS (SELECT * FROM served_scores WHERE side < '2026-03-01'),
current_values AS (SELECT * FROM served_scores WHERE side >= '2026-03-01')
