-- uses: topic, tokens
WITH offered AS (
    SELECT m.* EXCLUDE (amount), cents AS amount, customer_token
    FROM valid_messages AS m JOIN tokens ON customer = customer_id
    WHERE cents > 0
),
contenders AS (
    SELECT topic_partition, topic_offset, received_at, transaction_id, customer_token, amount,
        struct_pack(customer_token, event_time, amount, currency, merchant_category, country,
            device_trust_score, account_age_days, is_new_device, velocity_1h, distance_km,
            chargeback_history) AS content
    FROM (FROM offered UNION ALL BY NAME FROM transaction_events)
),
holders AS (
    SELECT DISTINCT ON (transaction_id) * FROM contenders
    ORDER BY received_at NULLS FIRST, topic_partition, topic_offset
),
fates AS (
    SELECT t.topic_partition, t.topic_offset,
        CASE WHEN payload IS NULL THEN 'tombstone'
            WHEN stage IS DISTINCT FROM 'valid' THEN 'invalid'
            WHEN cents = 0 THEN 'amount_check'
            WHEN h.topic_partition = t.topic_partition AND h.topic_offset = t.topic_offset
                THEN 'inserted'
            WHEN h.content = own.content THEN 'duplicate' ELSE 'key_conflict' END AS fate,
        t.valid_id AS transaction_id, h.customer_token, h.amount AS stored_amount
    FROM (SELECT *, if(stage = 'valid', r.transaction_id, NULL) AS valid_id FROM topic) AS t
    LEFT JOIN contenders AS own USING (topic_partition, topic_offset)
    LEFT JOIN holders AS h ON h.transaction_id = t.valid_id
)
SELECT topic_partition, topic_offset,
    if(fate IN ('tombstone', 'inserted', 'duplicate'), fate, 'dead_letter') AS outcome,
    nullif(fate, outcome) AS error, transaction_id, customer_token, stored_amount
FROM fates
