-- uses: topic
SELECT field,
    CASE WHEN field = 'is_fraud' THEN 'optional' WHEN field IN record_fields.names THEN 'required'
        ELSE 'extra' END AS kind,
    count(*) FILTER (json_type(members[field]) <> 'NULL') AS with_value,
    count(*) FILTER (json_type(members[field]) = 'NULL') AS with_null,
    count(*) FILTER (NOT map_contains(members, field)) AS absent
FROM record_fields,
    (SELECT unnest(map_keys(members)) AS field FROM topic
        UNION SELECT unnest(names) FROM record_fields)
LEFT JOIN topic ON true
GROUP BY field, kind
