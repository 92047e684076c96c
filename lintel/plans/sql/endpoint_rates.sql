WITH windowed AS (
    SELECT *, date_trunc('minute', make_timestamp(epoch_us(ts))) - to_minutes(unnest(range(5))) AS window_start
    FROM http_requests
    WHERE status_code IS NOT NULL
), counts AS (
    SELECT window_start, service, http_method, endpoint, status_code, count(*) AS n FROM windowed GROUP BY ALL
)
SELECT *, n / 300 AS requests_per_second,
       (row_number() OVER (PARTITION BY window_start
                           ORDER BY n DESC, service, http_method, endpoint, status_code))::INT AS busy_rank
FROM counts
