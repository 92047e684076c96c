WITH windowed AS (
    SELECT *, date_trunc('minute', make_timestamp(epoch_us(ts))) - to_minutes(unnest(range(60))) AS window_start
    FROM http_requests
    WHERE status_code IS NOT NULL
), counts AS (
    SELECT window_start, status_code, count(*) AS n FROM windowed GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY window_start) AS share FROM counts
