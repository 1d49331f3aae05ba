-- uses: topic
SELECT topic_partition, topic_offset,
    CASE WHEN payload IS NULL THEN 'tombstone' WHEN stage = 'valid' THEN 'handled'
        ELSE 'dead_letter' END AS outcome,
    if(outcome = 'handled', r.transaction_id, NULL) AS transaction_id,
    if(outcome = 'dead_letter', coalesce(stage, 'malformed'), NULL) AS error_stage,
    if(outcome = 'dead_letter', coalesce(bad_fields, []), NULL) AS bad_fields,
    if(outcome = 'dead_letter', payload, NULL) AS payload
FROM topic
