SELECT transaction_id,
    (('0x' || left(md5('42' || transaction_id), 8))::BIGINT % 10000)::INT AS bucket,
    if(bucket >= 8000, 'test', 'train') AS split, label
FROM transaction_events
WHERE label IS NOT NULL
