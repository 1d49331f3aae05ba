-- Every payload, body and log line that is a strict JSON object, with the last value of each key.
object_texts AS (
    SELECT text
    FROM (
        SELECT try(decode(payload)) AS text FROM transaction_messages
        UNION SELECT body FROM scoring_requests
        UNION SELECT log_line FROM service_logs
    )
    WHERE try(json_type(text)) = 'OBJECT'
        AND NOT regexp_matches(
            regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[]}]')
),
object_members AS (
    SELECT text, member.key, arg_max(member.value, member.id) AS value
    FROM object_texts, json_each(text) AS member
    GROUP BY ALL
),
objects AS (
    SELECT text,
        coalesce(map_from_entries(list((key, value)) FILTER (key IS NOT NULL)), MAP {}) AS members
    FROM object_texts LEFT JOIN object_members USING (text)
    GROUP BY text
)
