-- uses: readings
SELECT DISTINCT log_file, line_no, 'risk-api' AS service, members IS NOT NULL AS is_json,
    reading.moment AS logged_at, timezone('UTC', logged_at)::DATE AS log_date,
    members['level'] ->> '$' AS level, members['logger'] ->> '$' AS logger,
    if(is_json, members['message'] ->> '$', log_line) AS message,
    members['request_id'] ->> '$' AS request_id, members['model_name'] ->> '$' AS model_name,
    members['model_version'] ->> '$' AS model_version, members['decision'] ->> '$' AS decision,
    CASE WHEN json_type(members['status_code']) IN ('BIGINT', 'UBIGINT')
        THEN try_cast(members['status_code'] ->> '$' AS INT) END AS status_code,
    CASE WHEN json_type(members['duration_ms']) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(members['duration_ms'] ->> '$' AS DOUBLE) END AS duration_ms,
    members['exception'] ->> '$' AS exception
FROM service_logs
LEFT JOIN objects ON text = log_line
LEFT JOIN readings ON cell = (members['timestamp'] ->> '$')
