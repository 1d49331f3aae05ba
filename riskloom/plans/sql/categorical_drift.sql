WITH counts AS (
    SELECT field, value,
        count(*) FILTER (event_time < TIMESTAMPTZ '2026-03-01 00:00:00+00') AS a,
        count(*) FILTER (event_time >= TIMESTAMPTZ '2026-04-01 00:00:00+00') AS b
    FROM (
        SELECT event_time,
            unnest(['merchant_category', 'country', 'currency', 'is_new_device']) AS field,
            unnest([merchant_category, country, currency, is_new_device::VARCHAR]) AS value
        FROM transaction_events
    )
    GROUP BY field, value
    HAVING a + b > 0
),
shares AS (
    SELECT *, greatest(a / sum(a) OVER (PARTITION BY field), 1e-6) AS p,
        greatest(b / sum(b) OVER (PARTITION BY field), 1e-6) AS q, (q - p) * ln(q / p) AS term
    FROM counts
)
SELECT field, count(*) AS bins, count(*) FILTER (a = 0) AS new_values, round(sum(term), 6) AS psi,
    CASE WHEN sum(term) >= 0.25 THEN 'critical' WHEN sum(term) >= 0.1 THEN 'warning'
        ELSE 'stable' END AS status
FROM shares
GROUP BY field
HAVING sum(a) > 0 AND sum(b) > 0
