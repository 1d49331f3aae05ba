-- uses: stored_records, featured
SELECT position, feature, count(*) AS row_count,
    round(sum((value * 1e15)::HUGEINT) // count(*) / 1e6) / 1e9 AS mean,
    if(stddev_pop(value) < 1e-8, 1, stddev_pop(value)) AS scale,
    min(value) AS min_value, max(value) AS max_value
FROM feature_values
GROUP BY ALL
