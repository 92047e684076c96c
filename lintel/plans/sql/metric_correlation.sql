WITH named AS (
    SELECT experiment_name, run_id, metrics,
           unnest(['test_r2_score', 'test_rmse', 'test_mae', 'cv_r2_mean']) AS metric
    FROM training_runs
    WHERE active
), pairs AS (
    SELECT a.experiment_name, a.metric AS metric_a, b.metric AS metric_b,
           isfinite(a.metrics[a.metric]) AND isfinite(b.metrics[b.metric]) AS complete,
           if(complete, a.metrics[a.metric], NULL) AS x, if(complete, b.metrics[b.metric], NULL) AS y
    FROM named a JOIN named b USING (run_id)
)
SELECT experiment_name, metric_a, metric_b, count(x) AS n,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY experiment_name, metric_a, metric_b
