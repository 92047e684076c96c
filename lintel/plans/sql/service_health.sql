WITH counts AS (
    SELECT service, instance_name, make_timestamp(epoch_us(ts))::DATE AS probe_date, count(*) AS n_probes,
           count(*) FILTER (is_up) AS n_reachable, count(prediction) AS n_responsive,
           count(*) FILTER (prediction BETWEEN 50000 AND 2000000) AS n_in_bounds,
           count(*) FILTER (latency_ms < 1000) AS n_fast
    FROM health_probes
    GROUP BY ALL
)
SELECT *, 100 * (n_reachable + n_responsive + n_in_bounds + n_fast) / (4 * n_probes) AS health_score,
       CASE WHEN health_score = 100 THEN 'excellent' WHEN health_score >= 75 THEN 'good'
            WHEN health_score >= 0 THEN 'needs_attention' END AS verdict,
       health_score = 100 AS ready
FROM counts
