-- uses: stored_records, reference_period, current_period, psi, version_grades
SELECT model_name, model_version AS champion_version, drift_status,
    coalesce(status, 'unknown') AS performance_status,
    if(newest < TIMESTAMPTZ '2026-04-30 00:00:00+00', ['schedule'], [])
        || if(model_version IS NULL, ['no_champion'], [])
        || if(drift_status = 'critical', ['drift'], [])
        || if(status = 'critical', ['performance'], []) AS reasons,
    reasons <> [] AS should_retrain, drift_status = 'critical' AS promotion_blocked
FROM (SELECT model_name, max(registered_at) AS newest FROM model_versions GROUP BY ALL)
LEFT JOIN champions USING (model_name)
LEFT JOIN version_grades USING (model_name, model_version),
    (SELECT coalesce(arg_max(psi.status, exact), 'unknown') AS drift_status FROM psi)
