-- uses: stored_records, reference_period, candidate_weeks, psi, registry
WITH judged_versions AS (
    SELECT model_name, model_version, registered_at,
        (SELECT count(*) FROM transaction_events
            WHERE event_time >= registered_at - INTERVAL 168 HOUR AND event_time < registered_at)
            AS current_rows,
        max_psi, coalesce(worst, 'unknown') AS drift_status,
        CASE WHEN NOT usable THEN 'unusable' WHEN NOT passed THEN 'gate_failed'
            WHEN worst IN ('stable', 'warning') THEN 'promoted' ELSE 'drift_blocked' END AS outcome
    FROM versions
    LEFT JOIN (
        SELECT side, max(psi.psi) AS max_psi, arg_max(status, exact) AS worst FROM psi GROUP BY side
    ) ON side = [model_name, model_version]
    WHERE registered_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
)
SELECT * EXCLUDE (registered_at),
    last_value(if(outcome = 'promoted', model_version, NULL) IGNORE NULLS)
        OVER (PARTITION BY model_name ORDER BY registered_at, model_version) AS champion_after
FROM judged_versions
