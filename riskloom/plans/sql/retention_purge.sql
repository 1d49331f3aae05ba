SELECT timezone('UTC', event_time)::DATE AS event_date, count(*) AS rows_before,
    count(*) FILTER (expired) AS rows_expired, count(*) FILTER (NOT expired) AS rows_kept,
    coalesce(sum(amount) FILTER (NOT expired), 0) AS amount_kept
FROM (
    SELECT *, event_time < TIMESTAMPTZ '2026-01-31 00:00:00+00' AS expired FROM transaction_events
)
GROUP BY event_date
