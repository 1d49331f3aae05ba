-- uses: topic
SELECT etl_keeps, coalesce(stage = 'valid', false) AS domain_valid,
    coalesce(list_has_all(names, map_keys(members))
        AND length(sent[1]) <= 128 AND length(sent[2]) <= 128
        AND list_has_all(['is_fraud'], missing || unreadable || out_of_range), false)
        AS api_accepts,
    count(*) AS messages, count(*) / sum(count(*)) OVER () AS share
FROM topic
WHERE payload IS NOT NULL
GROUP BY 1, 2, 3
