-- uses: objects
-- What each distinct piece of text means as a word, a number, a count, a flag and a time.
cells AS (
    SELECT cell,
        regexp_replace(cell, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS word,
        regexp_extract(word,
            '^(\d{4})-(\d\d)-(\d\d)(?:[T ]([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?)?'
                || '(?:Z|([+-])([01]\d|2[0-3]):?([0-5]\d))?)?$',
            ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'sign', 'oh', 'om']) AS p
    FROM (
        SELECT unnest([transaction_id, customer_id, event_time, amount, currency, merchant_category,
            country, device_trust_score, account_age_days, is_new_device, velocity_1h, distance_km,
            chargeback_history, is_fraud]) AS cell
        FROM raw_transactions
        UNION SELECT value ->> '$' FROM object_members
    )
),
readings AS (
    SELECT cell, {
        text: cell,
        word: word,
        number: CASE WHEN regexp_full_match(word, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(word AS DOUBLE)) THEN try_cast(word AS DOUBLE) END,
        whole: CASE WHEN regexp_full_match(word, '[+-]?\d+') THEN try_cast(word AS INT) END,
        flag: CASE WHEN lower(word) IN ('1', 'true', 't', 'yes') THEN true
            WHEN lower(word) IN ('0', 'false', 'f', 'no') THEN false END,
        moment: timezone('UTC',
            try(make_date(nullif(p.y, '0000')::INT, p.mo::INT, p.d::INT))
            + to_seconds(('0' || p.h)::INT * 3600 + ('0' || p.mi)::INT * 60 + ('0' || p.s)::INT)
            + to_microseconds(rpad(p.f, 6, '0')::INT)
            - to_minutes((p.sign || '0' || p.oh)::INT * 60 + (p.sign || '0' || p.om)::INT))
    } AS reading
    FROM cells
)
