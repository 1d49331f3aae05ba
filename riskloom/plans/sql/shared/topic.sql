-- uses: judged
-- Each message judged as a record; `numbers` and `integers` hold the fields sent as JSON numbers.
typed_messages AS (
    SELECT *,
        [CASE WHEN json_type(members[name]) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND isfinite(try_cast(members[name] ->> '$' AS DOUBLE))
            THEN try_cast(members[name] ->> '$' AS DOUBLE) END FOR name IN names] AS numbers,
        [CASE WHEN json_type(members[name]) IN ('BIGINT', 'UBIGINT')
            THEN try_cast(members[name] ->> '$' AS INT) END FOR name IN names] AS integers
    FROM (SELECT *, try(decode(payload)) AS text FROM transaction_messages)
    LEFT JOIN json_records USING (text)
    LEFT JOIN judged USING (sent)
),
topic AS (
    SELECT *,
        coalesce(numbers[4] > 0 AND numbers[8] BETWEEN 0 AND 1 AND integers[9] >= 0
            AND integers[11] >= 0 AND numbers[12] >= 0 AND integers[13] >= 0, false) AS etl_keeps
    FROM typed_messages
),
valid_messages AS (
    SELECT topic_partition, topic_offset, received_at, r.*, cents FROM topic WHERE stage = 'valid'
)
