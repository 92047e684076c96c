WITH wide AS (
    SELECT run_id, experiment_name, coalesce(run_name, 'Unknown') AS run_name,
           coalesce(model_type, 'Unknown') AS model_type,
           CASE WHEN isfinite(metrics['test_r2_score']) THEN metrics['test_r2_score'] END AS test_r2_score,
           CASE WHEN isfinite(metrics['test_rmse']) THEN metrics['test_rmse'] END AS test_rmse,
           CASE WHEN isfinite(metrics['test_mae']) THEN metrics['test_mae'] END AS test_mae,
           CASE WHEN isfinite(metrics['cv_r2_mean']) THEN metrics['cv_r2_mean'] END AS cv_r2_mean,
           params['model_type'] AS param_model_type,
           params['hyperparameter_optimization'] AS param_hyperparameter_optimization,
           params['search_type'] AS param_search_type
    FROM training_runs
    WHERE active
)
SELECT *, row_number() OVER (ORDER BY test_r2_score DESC NULLS LAST, run_id) AS place FROM wide
