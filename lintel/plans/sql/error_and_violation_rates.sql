WITH windowed AS (
    SELECT *, date_trunc('minute', make_timestamp(epoch_us(ts))) - to_minutes(unnest(range(5))) AS window_start
    FROM http_requests
    WHERE status_code IS NOT NULL
), counts AS (
    SELECT window_start, service, count(*) AS n, count(*) FILTER (status_code BETWEEN 400 AND 599) AS n_errors,
           count(*) FILTER (status_code = 429) AS n_violations
    FROM windowed
    GROUP BY ALL
)
SELECT window_start, service, n, n_errors, 100 * n_errors / n AS error_pct,
       CASE WHEN error_pct >= 5 THEN 'red' WHEN error_pct >= 1 THEN 'yellow' ELSE 'green' END AS error_level,
       n_violations, n_violations / 300 AS violations_per_second,
       CASE WHEN n_violations >= 300 THEN 'red' WHEN n_violations >= 30 THEN 'yellow' ELSE 'green' END
           AS violation_level
FROM counts
