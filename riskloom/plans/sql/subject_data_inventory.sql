-- uses: delivered, tokens
SELECT *
FROM (
    SELECT customer_token, count(*) AS requests, min(requested_at) AS first_requested_at
    FROM deletion_requests
    WHERE customer_token IS NOT NULL
    GROUP BY ALL
) AS subject,
(
    SELECT count(*) AS stored_events, min(event_time) AS first_event_time,
        max(event_time) AS last_event_time
    FROM transaction_events AS e
    WHERE e.customer_token = subject.customer_token
),
(
    SELECT count(*) AS decisions, count(*) FILTER (decision = 'review') AS reviews
    FROM model_decisions JOIN transaction_events AS e USING (transaction_id)
    WHERE e.customer_token = subject.customer_token
),
(
    SELECT count(*) AS raw_rows
    FROM delivered JOIN tokens ON customer = r.customer_id
    WHERE tokens.customer_token = subject.customer_token
)
