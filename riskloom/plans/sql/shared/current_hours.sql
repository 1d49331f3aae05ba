-- uses: featured
current_values AS (
    SELECT {position: position, feature: feature} AS grp, date_trunc('hour', utc) AS side, value
    FROM feature_values
    WHERE origin = 'topic'
)
