WITH listed AS (
    SELECT *, unnest(['test_r2_score', 'test_rmse']) AS metric, unnest([-1, 1]) AS direction
    FROM training_runs
    WHERE active
)
SELECT metric,
       (row_number() OVER (PARTITION BY metric ORDER BY direction * metrics[metric], start_time DESC, run_id))::INT
           AS place,
       run_id, experiment_name, coalesce(run_name, 'Unknown') AS run_name,
       coalesce(model_type, 'Unknown') AS model_type, 'runs:/' || run_id || '/model' AS model_uri,
       metrics[metric] AS metric_value
FROM listed
WHERE isfinite(metrics[metric])
QUALIFY place <= 10
