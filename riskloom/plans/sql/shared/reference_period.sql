-- uses: featured
reference_values AS (
    SELECT {position: position, feature: feature} AS grp, value
    FROM feature_values
    WHERE origin = 'store' AND utc < '2026-03-01'
)
