-- uses: buckets
SELECT model_version, bucket, upper_s,
    count(*) FILTER (upper_s IS NULL OR prediction_s <= upper_s) AS cumulative_count,
    count(*) AS observations, sum(prediction_s) AS sum_s
FROM http_requests, buckets
WHERE isfinite(prediction_s) AND model_version IS NOT NULL
GROUP BY ALL
