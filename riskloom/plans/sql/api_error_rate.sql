SELECT timezone('UTC', date_trunc('hour', timezone('UTC', finished_at))) AS hour_start,
    instance_name, count(*) AS requests,
    count(*) FILTER (status_code BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors,
    server_errors / requests AS error_rate,
    sum(server_errors) OVER (PARTITION BY hour_start) / sum(requests) OVER (PARTITION BY hour_start)
        AS fleet_error_rate
FROM http_requests
WHERE http_method = 'POST' AND url_path = '/v1/risk-score'
GROUP BY hour_start, instance_name
