SELECT instance_name, finished_at AS silent_since, finished_at + INTERVAL 2 MINUTE AS fired_at,
    lead(finished_at) OVER (PARTITION BY instance_name ORDER BY finished_at) AS resolved_at,
    (epoch_us(coalesce(resolved_at, as_of)) - epoch_us(finished_at)) // 1000000 AS silent_seconds
FROM (
    SELECT DISTINCT instance_name, finished_at, TIMESTAMPTZ '2026-05-01 00:00:00+00' AS as_of
    FROM http_requests
)
WHERE finished_at <= as_of
QUALIFY coalesce(resolved_at, as_of) > fired_at
