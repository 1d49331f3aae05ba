-- uses: delivered
SELECT r.transaction_id AS transaction_id, count(*) AS published, count(*) AS consumed,
    true AS intact, max(r.event_time) AS last_event_time, max(r.amount) AS max_amount
FROM delivered
WHERE stage = 'valid'
GROUP BY 1
