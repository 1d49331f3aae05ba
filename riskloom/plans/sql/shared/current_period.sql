-- uses: featured
current_values AS (
    SELECT {position: position, feature: feature} AS grp, 0 AS side, value
    FROM feature_values
    WHERE utc >= '2026-04-01'
)
