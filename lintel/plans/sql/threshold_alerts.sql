WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(ts))) AS window_start
    FROM http_requests
    WHERE status_code IS NOT NULL
), counts AS (
    SELECT window_start, service, count(*) AS n, count(*) FILTER (status_code BETWEEN 400 AND 599) AS n_errors,
           count(*) FILTER (status_code = 429) AS n_violations
    FROM windowed
    GROUP BY ALL
), bucketed AS (
    SELECT window_start, service, duration,
           unnest([0, 0.01, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5]::DOUBLE[]) AS low,
           unnest([0.01, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 10]::DOUBLE[]) AS high
    FROM windowed
), buckets AS (
    SELECT window_start, service, low, high, count(*)::DOUBLE AS total,
           count(*) FILTER (low > 0 AND duration <= low) AS below, count(*) FILTER (duration <= high) AS reached
    FROM bucketed
    GROUP BY window_start, service, low, high
), quantiles AS (
    SELECT window_start, service,
           coalesce(arg_min(low + (high - low) * (0.5 * total - below) / (reached - below), high)
                        FILTER (reached >= 0.5 * total), 10) AS p50,
           coalesce(arg_min(low + (high - low) * (0.95 * total - below) / (reached - below), high)
                        FILTER (reached >= 0.95 * total), 10) AS p95
    FROM buckets
    GROUP BY window_start, service
), service_days AS (
    SELECT service, unnest((SELECT list(DISTINCT window_start::DATE) FROM windowed)) AS busy_day
    FROM (SELECT DISTINCT service FROM windowed)
), expected AS (
    SELECT busy_day + to_minutes(5 * unnest(range(288))) AS window_start, service FROM service_days
)
SELECT window_start, service, 'latency' AS rule, n, 1000 * p95 AS observed, 1000::DOUBLE AS threshold
FROM counts JOIN quantiles USING (window_start, service)
WHERE 1000 * p95 > 1000
UNION ALL
SELECT window_start, service, 'errors', n, 100 * n_errors / n, 5
FROM counts
WHERE 100 * n_errors / n > 5
UNION ALL
SELECT window_start, service, 'low_traffic', 0, 0, 0.1
FROM expected ANTI JOIN counts USING (window_start, service)
