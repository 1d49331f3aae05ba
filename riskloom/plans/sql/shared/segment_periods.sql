-- uses: featured
segment_values AS (
    SELECT {merchant_category: merchant_category, feature: feature} AS grp, 0 AS side, value, utc
    FROM feature_values
),
reference_values AS (SELECT * FROM segment_values WHERE utc < '2026-03-01'),
current_values AS (SELECT * FROM segment_values WHERE utc >= '2026-04-01')
