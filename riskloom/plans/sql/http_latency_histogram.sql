-- uses: buckets
SELECT http_method, url_path, bucket, upper_s,
    count(*) FILTER (upper_s IS NULL OR duration_s <= upper_s) AS cumulative_count,
    count(*) AS observations, sum(duration_s) AS sum_s
FROM http_requests, buckets
WHERE isfinite(duration_s)
GROUP BY ALL
