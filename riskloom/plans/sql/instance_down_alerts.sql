WITH attempts AS (
    SELECT instance_name, scraped_at, count(*) FILTER (NOT is_up) > 0 AS failed
    FROM instance_scrapes
    WHERE scraped_at <= TIMESTAMPTZ '2026-05-01 00:00:00+00'
    GROUP BY ALL
),
failures AS (
    SELECT *, min(scraped_at) FILTER (NOT failed)
        OVER (PARTITION BY instance_name ORDER BY scraped_at DESC) AS resolved_at
    FROM attempts
    QUALIFY failed
),
runs AS (
    SELECT instance_name, resolved_at, list(scraped_at ORDER BY scraped_at) AS times
    FROM failures
    GROUP BY ALL
)
SELECT instance_name, times[1] AS started_at,
    [t FOR t IN times IF t >= times[1] + INTERVAL 2 MINUTE][1] AS fired_at,
    times[-1] AS last_failed_at, resolved_at, len(times) AS failed_times
FROM runs
WHERE times[-1] >= times[1] + INTERVAL 2 MINUTE
