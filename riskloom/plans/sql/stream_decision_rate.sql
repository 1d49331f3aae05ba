SELECT date_trunc('minute', decided_at) - to_minutes(back) AS window_start, decision,
    count(*) AS decisions, count(*) / 300 AS per_second
FROM model_decisions, range(5) AS shifts (back)
GROUP BY ALL
