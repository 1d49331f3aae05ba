WITH probes AS (
    SELECT instance_name, finished_at, bool_or(status_code = 503) AS failed
    FROM http_requests
    WHERE url_path = '/health/ready' AND status_code IN (200, 503)
    GROUP BY ALL
),
failures AS (
    SELECT *, min(finished_at) FILTER (NOT failed)
        OVER (PARTITION BY instance_name ORDER BY finished_at DESC) AS resolved_at
    FROM probes
    QUALIFY failed
),
runs AS (
    SELECT instance_name, resolved_at, list(finished_at ORDER BY finished_at) AS times
    FROM failures
    GROUP BY ALL
)
SELECT instance_name, times[1] AS started_at,
    [t FOR t IN times IF t >= times[1] + INTERVAL 2 MINUTE][1] AS fired_at,
    times[-1] AS last_failed_at, resolved_at, len(times) AS failed_times
FROM runs
WHERE times[-1] >= times[1] + INTERVAL 2 MINUTE
