-- uses: topic
SELECT DISTINCT ON (r.transaction_id) r.*, topic_partition, topic_offset
FROM topic
WHERE stage = 'valid'
ORDER BY received_at, topic_partition, topic_offset
