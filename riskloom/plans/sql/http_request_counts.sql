SELECT http_method, url_path, status_code, count(*) AS requests FROM http_requests GROUP BY ALL
