-- uses: topic
SELECT transaction_id, coalesce(copies, 0) AS messages, m.amount AS topic_amount,
    e.amount AS stored_amount,
    CASE WHEN e.amount IS NULL THEN 'topic_only' WHEN copies IS NULL THEN 'store_only'
        WHEN cents <> e.amount THEN 'amount_differs' ELSE 'matched' END AS status
FROM (
    SELECT DISTINCT ON (transaction_id) *, count(*) OVER (PARTITION BY transaction_id) AS copies
    FROM valid_messages
    ORDER BY received_at DESC, topic_partition DESC, topic_offset DESC
) AS m
FULL JOIN transaction_events AS e USING (transaction_id)
WHERE copies > 0 OR e.event_time >= TIMESTAMPTZ '2026-04-24 00:00:00+00'
