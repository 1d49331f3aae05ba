SELECT decided_at AS silent_since, decided_at + INTERVAL 30 MINUTE AS fired_at,
    lead(decided_at) OVER (ORDER BY decided_at) AS resolved_at,
    (epoch_us(coalesce(resolved_at, as_of)) - epoch_us(decided_at)) // 1000000 AS silent_seconds
FROM (
    SELECT DISTINCT decided_at, TIMESTAMPTZ '2026-05-01 00:00:00+00' AS as_of FROM model_decisions
)
WHERE decided_at <= as_of
QUALIFY coalesce(resolved_at, as_of) > fired_at
