WITH flat AS (
    SELECT run_id, experiment_name, coalesce(model_type, 'Unknown') AS model_type,
           nullif(len(list_filter(map_keys(params), lambda name: starts_with(name, 'final_'))), 0)::INT AS n_params,
           CASE WHEN isfinite(metrics['test_r2_score']) THEN metrics['test_r2_score'] END AS test_r2,
           CASE WHEN isfinite(metrics['test_rmse']) THEN metrics['test_rmse'] END AS test_rmse,
           CASE WHEN isfinite(metrics['test_mae']) THEN metrics['test_mae'] END AS test_mae,
           CASE WHEN isfinite(metrics['cv_r2_mean']) THEN metrics['cv_r2_mean'] END AS cv_r2_mean,
           CASE WHEN isfinite(metrics['cv_r2_std']) THEN metrics['cv_r2_std'] END AS cv_r2_std
    FROM training_runs
    WHERE active
)
SELECT run_id, experiment_name, model_type, n_params IS NOT NULL AS tuned, n_params,
       test_r2, test_rmse, test_mae, cv_r2_mean, cv_r2_std,
       row_number() OVER (PARTITION BY experiment_name ORDER BY test_r2 DESC NULLS LAST, run_id) AS run_rank
FROM flat
