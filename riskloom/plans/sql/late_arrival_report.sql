-- uses: topic
SELECT topic_partition, timezone('UTC', received_at)::DATE AS received_date, count(*) AS messages,
    count(*) FILTER (received_at > event_time + INTERVAL 10 MINUTE) AS delayed,
    count(*) FILTER (received_at < event_time) AS early,
    count(*) FILTER (newest > event_time + INTERVAL 10 MINUTE) AS behind_watermark,
    floor(max(epoch_us(received_at) - epoch_us(event_time)) / 1e6)::BIGINT AS max_delay_seconds
FROM (
    SELECT *, max(event_time) OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS newest
    FROM valid_messages
)
GROUP BY ALL
