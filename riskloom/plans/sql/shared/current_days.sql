-- uses: featured
current_values AS (
    SELECT {position: position, feature: feature} AS grp, utc::DATE AS side, value
    FROM feature_values
    WHERE utc >= '2026-03-01'
)
