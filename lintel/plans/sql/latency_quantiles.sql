WITH windowed AS (
    SELECT *, date_trunc('minute', make_timestamp(epoch_us(ts))) - to_minutes(unnest(range(5))) AS window_start
    FROM http_requests
    WHERE status_code IS NOT NULL
), counts AS (
    SELECT window_start, service, count(*) AS n FROM windowed GROUP BY ALL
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
)
SELECT window_start, service, n, p50, p95
FROM counts JOIN quantiles USING (window_start, service)
