WITH windowed AS (
    SELECT *, date_trunc('minute', make_timestamp(epoch_us(ts))) - to_minutes(unnest(range(5))) AS window_start
    FROM http_requests
    WHERE status_code IS NOT NULL
), labelled AS (
    SELECT window_start, unnest(['service', 'status_code']) AS dimension,
           unnest([service, status_code::VARCHAR]) AS label
    FROM windowed
)
SELECT window_start, dimension, label, count(*) AS n, count(*) / 300 AS requests_per_second
FROM labelled
GROUP BY ALL
