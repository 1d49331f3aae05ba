-- uses: stored_records, scores
WITH standing AS (
    SELECT DISTINCT ON (transaction_id) * FROM model_decisions
    ORDER BY decided_at DESC, request_id DESC
),
again AS (
    SELECT transaction_id, model_version AS new_version, round(score, 6) AS new_score,
        if(score >= threshold, 'review', 'approve') AS new_decision
    FROM scores JOIN champions USING (model_name, model_version)
    WHERE model_name = 'risk-scorer'
)
SELECT transaction_id, request_id AS old_request_id, model_version AS old_version,
    decision AS old_decision, new_version, new_score, new_decision,
    CASE WHEN 'risk-scorer' NOT IN (SELECT c.model_name FROM champions AS c) THEN 'no_champion'
        WHEN new_decision IS NULL THEN 'not_stored'
        WHEN new_decision = decision THEN 'confirmed' ELSE 'changed' END AS outcome
FROM standing
ANTI JOIN (SELECT * FROM versions WHERE usable) USING (model_name, model_version)
LEFT JOIN again USING (transaction_id)
