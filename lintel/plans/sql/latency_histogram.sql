WITH bounded AS (
    SELECT *, unnest(['0.01', '0.05', '0.1', '0.25', '0.5', '1.0', '2.5', '5.0', '10.0', '+Inf']) AS upper_bound
    FROM http_requests
    WHERE status_code IS NOT NULL
)
SELECT service, http_method, endpoint, upper_bound,
       count(*) FILTER (upper_bound = '+Inf' OR duration <= TRY_CAST(upper_bound AS DOUBLE)) AS n_at_most,
       count(*) AS n, coalesce(sum(duration) FILTER (isfinite(duration)), 0) AS duration_sum
FROM bounded
GROUP BY ALL
