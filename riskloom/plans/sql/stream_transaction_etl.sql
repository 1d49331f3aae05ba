-- uses: topic
SELECT topic_partition, topic_offset, sent[1] AS transaction_id, sent[2] AS customer_id,
    r.event_time, numbers[4] AS amount, sent[5] AS currency, sent[6] AS merchant_category,
    sent[7] AS country, numbers[8] AS device_trust_score, integers[9] AS account_age_days,
    r.is_new_device, integers[11] AS velocity_1h, numbers[12] AS distance_km,
    integers[13] AS chargeback_history, integers[14] AS is_fraud, ln(1 + numbers[4]) AS amount_log,
    timezone('UTC', r.event_time)::DATE AS event_date
FROM topic
WHERE etl_keeps
