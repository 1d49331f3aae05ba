WITH gaps AS (
    SELECT scraped_at AS silent_since, lead(scraped_at) OVER (ORDER BY scraped_at) AS resolved_at,
        epoch_us(coalesce(resolved_at, TIMESTAMPTZ '2026-05-01 00:00:00+00')) - epoch_us(scraped_at)
            AS micros
    FROM instance_scrapes
    WHERE is_up IS NOT NULL AND scraped_at <= TIMESTAMPTZ '2026-05-01 00:00:00+00'
)
SELECT silent_since, silent_since + INTERVAL 2 MINUTE AS fired_at, resolved_at,
    micros // 1000000 AS silent_seconds
FROM gaps
WHERE micros > 120000000
