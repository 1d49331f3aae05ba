-- uses: readings
-- Each distinct record, as the list `sent` of its 14 texts, with its parsed fields `r` and verdict.
record_fields AS (
    SELECT ['transaction_id', 'customer_id', 'event_time', 'amount', 'currency',
        'merchant_category', 'country', 'device_trust_score', 'account_age_days', 'is_new_device',
        'velocity_1h', 'distance_km', 'chargeback_history', 'is_fraud'] AS names
),
file_records AS (
    SELECT source_file, line_no, folder,
        [transaction_id, customer_id, event_time, amount, currency, merchant_category, country,
            device_trust_score, account_age_days, is_new_device, velocity_1h, distance_km,
            chargeback_history, is_fraud] AS sent
    FROM raw_transactions
),
json_records AS (
    SELECT text, members, [members[name] ->> '$' FOR name IN names] AS sent
    FROM objects, record_fields
),
read_records AS (
    SELECT sent, list(reading ORDER BY place) AS v
    FROM (
        SELECT sent, unnest(sent) AS cell, generate_subscripts(sent, 1) AS place
        FROM (SELECT sent FROM file_records UNION SELECT sent FROM json_records)
    ) LEFT JOIN readings USING (cell)
    GROUP BY sent
),
parsed_records AS (
    SELECT sent, names, try_cast(v[4].word AS DECIMAL(18, 2)) AS cents, {
        transaction_id: v[1].word, customer_id: v[2].word, event_time: v[3].moment,
        amount: v[4].number, currency: upper(v[5].word), merchant_category: lower(v[6].word),
        country: upper(v[7].word), device_trust_score: v[8].number, account_age_days: v[9].whole,
        is_new_device: v[10].flag, velocity_1h: v[11].whole, distance_km: v[12].number,
        chargeback_history: v[13].whole, is_fraud: v[14].whole
    } AS r
    FROM read_records, record_fields
),
record_faults AS (
    SELECT *,
        list_sort([names[i] FOR i IN range(1, 14) IF sent[i] IS NULL]) AS missing,
        [names[i] FOR i IN [14] || range(1, 14) IF sent[i] IS NOT NULL
            AND (to_json(r) ->> names[i]) IS NULL
            AND NOT (i = 14 AND sent[i] IN ('', 'null'))] AS unreadable,
        [names[i] FOR i IN range(1, 15) IF NOT [
            r.transaction_id <> '', r.customer_id <> '', true, r.amount > 0 AND r.amount <= 1e6,
            r.currency IN ('PLN', 'EUR', 'GBP', 'USD'),
            r.merchant_category IN
                ('grocery', 'electronics', 'travel', 'gaming', 'fashion', 'utilities'),
            r.country IN ('PL', 'DE', 'FR', 'GB', 'US', 'ES', 'IT'),
            r.device_trust_score BETWEEN 0 AND 1, r.account_age_days >= 0, true, r.velocity_1h >= 0,
            r.distance_km >= 0, r.chargeback_history >= 0, r.is_fraud IN (0, 1)
        ][i]] AS out_of_range
    FROM parsed_records
),
judged AS (
    SELECT *,
        CASE WHEN missing <> [] THEN 'missing' WHEN unreadable <> [] THEN 'parse'
            WHEN out_of_range <> [] THEN 'range' ELSE 'valid' END AS stage,
        CASE WHEN missing <> [] THEN missing WHEN unreadable <> [] THEN unreadable[:1]
            ELSE out_of_range END AS bad_fields
    FROM record_faults
)
