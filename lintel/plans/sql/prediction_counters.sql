WITH requests AS (
    SELECT *,
           http_method = 'POST' AND (status_code = 200 OR status_code BETWEEN 500 AND 599)
               AND endpoint IN ('/v1/predict', '/api/v1/predict', '/v1/infer', '/api/v1/infer', '/predict') AS scored
    FROM http_requests
    WHERE status_code IS NOT NULL
)
SELECT service, count(*) FILTER (scored AND status_code = 200) AS n_success,
       count(*) FILTER (scored AND status_code <> 200) AS n_error,
       count(*) FILTER (status_code = 429) AS n_rate_limited,
       coalesce(sum(duration) FILTER (scored AND isfinite(duration)), 0) AS duration_sum,
       [count(*) FILTER (scored AND duration <= 0.01),
        count(*) FILTER (scored AND duration <= 0.05),
        count(*) FILTER (scored AND duration <= 0.1),
        count(*) FILTER (scored AND duration <= 0.25),
        count(*) FILTER (scored AND duration <= 0.5),
        count(*) FILTER (scored AND duration <= 1),
        count(*) FILTER (scored AND duration <= 2.5),
        count(*) FILTER (scored AND duration <= 5),
        count(*) FILTER (scored)] AS buckets
FROM requests
GROUP BY service
