-- uses: objects
SELECT log_file, key AS leaked_key, count(DISTINCT line_no) AS line_count,
    min(line_no) AS first_line, max(line_no) AS last_line
FROM service_logs JOIN object_members ON text = log_line
WHERE json_type(value) <> 'NULL'
    AND key NOT IN ('timestamp', 'level', 'logger', 'message', 'request_id', 'model_name',
        'model_version', 'decision', 'status_code', 'duration_ms', 'exception')
GROUP BY ALL
