-- uses: featured
file_values AS (
    SELECT {position: position, feature: feature} AS grp, 0 AS side, value, folder
    FROM feature_values
),
reference_values AS (SELECT * FROM file_values WHERE folder = 'reference'),
current_values AS (SELECT * FROM file_values WHERE folder = 'current')
