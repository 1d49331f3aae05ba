-- uses: registry
SELECT DISTINCT ON (request_id) request_id, transaction_id, d.model_name, d.model_version, decision,
    decided_at, customer_token, feature_schema_version, data_fingerprint, threshold, promoted_at,
    event_time IS NOT NULL AND registered_at IS NOT NULL AND promoted_at IS NOT NULL AS traceable
FROM model_decisions AS d
LEFT JOIN transaction_events USING (transaction_id)
LEFT JOIN model_versions USING (model_name, model_version)
LEFT JOIN promotions AS p
    ON p.model_name = d.model_name AND p.model_version = d.model_version
    AND promoted_at <= decided_at
ORDER BY recency
