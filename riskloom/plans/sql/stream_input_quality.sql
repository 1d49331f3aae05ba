-- uses: topic
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS hour_start,
    count(*) AS messages, count(*) - count(payload) AS tombstones,
    count(payload) - count(*) FILTER (stage = 'valid') AS invalid,
    count(payload) - count(stage) AS malformed,
    invalid / greatest(count(payload), 1) AS invalid_rate, 100 * invalid <= count(payload) AS passed
FROM topic
GROUP BY hour_start
