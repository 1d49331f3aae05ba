-- uses: featured
current_values AS (
    SELECT {position: position, feature: feature} AS grp, [model_name, model_version] AS side, value
    FROM feature_values JOIN model_versions
        ON event_time >= registered_at - INTERVAL 168 HOUR AND event_time < registered_at
    WHERE registered_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
)
