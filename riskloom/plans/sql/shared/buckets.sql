buckets AS (
    SELECT generate_subscripts(bounds, 1)::INT AS bucket, unnest(bounds) AS upper_s
    FROM (SELECT [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 7.5, 10,
        NULL]::DOUBLE[] AS bounds)
)
