-- uses: registry
SELECT promotion_no, served_version, model_name, model_version AS promoted_version,
    count(*) AS stale_decisions, min(decided_at) AS first_at, max(decided_at) AS last_at,
    max(epoch_us(decided_at) - epoch_us(promoted_at)) // 1000000 AS lag_seconds
FROM (
    SELECT DISTINCT ON (request_id) p.*, d.model_version AS served_version, decided_at
    FROM model_decisions AS d
    JOIN promotions AS p ON p.model_name = d.model_name AND promoted_at <= decided_at
    ORDER BY recency
)
WHERE served_version <> model_version
GROUP BY ALL
