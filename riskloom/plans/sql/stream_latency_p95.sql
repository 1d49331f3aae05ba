-- uses: buckets
WITH counts AS (
    SELECT timezone('UTC', time_bucket(INTERVAL 5 MINUTE, timezone('UTC', finished_at)))
            AS window_start,
        bucket, upper_s, count(*) AS observations,
        count(*) FILTER (upper_s IS NULL OR duration_s <= upper_s) AS reached
    FROM http_requests, buckets
    WHERE isfinite(duration_s)
    GROUP BY ALL
),
steps AS (
    SELECT *, 95 * observations / 100 AS wanted, lag(upper_s, 1, 0) OVER upward AS lower_s,
        lag(reached, 1, 0) OVER upward AS earlier
    FROM counts
    WINDOW upward AS (PARTITION BY window_start ORDER BY bucket)
)
SELECT window_start, observations,
    coalesce(lower_s + (upper_s - lower_s) * (wanted - earlier) / (reached - earlier), 10) AS p95_s
FROM steps
WHERE earlier < wanted AND wanted <= reached
