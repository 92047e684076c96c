WITH counted AS (
    SELECT *, date_trunc('minute', make_timestamp(epoch_us(ts))) AS minute_start
    FROM http_requests
    WHERE status_code IS NOT NULL AND NOT epoch_us(arrived_at) - epoch_us(ts) > 600000000
), endpoints AS (
    SELECT window_start, service, http_method, endpoint, status_code, count(*) AS n
    FROM (SELECT *, minute_start - to_minutes(unnest(range(5))) AS window_start FROM counted)
    GROUP BY ALL
), statuses AS (
    SELECT window_start, status_code, count(*) AS n
    FROM (SELECT *, minute_start - to_minutes(unnest(range(60))) AS window_start FROM counted)
    GROUP BY ALL
)
SELECT 'endpoints' AS panel, *, n / 300 AS requests_per_second,
       (row_number() OVER (PARTITION BY window_start
                           ORDER BY n DESC, service, http_method, endpoint, status_code))::INT AS busy_rank,
       NULL::DOUBLE AS share
FROM endpoints
UNION ALL
SELECT 'statuses', window_start, 'all', 'all', 'all', status_code, n, NULL, NULL,
       n / sum(n) OVER (PARTITION BY window_start)
FROM statuses
