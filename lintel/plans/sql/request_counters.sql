SELECT service, http_method, endpoint, status_code, count(*) AS n
FROM http_requests
WHERE status_code IS NOT NULL
GROUP BY ALL
