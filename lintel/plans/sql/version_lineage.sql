SELECT model_name, model_version, stage, description,
    'models:/' || model_name || '/' || model_version AS model_uri,
    v.run_id, r.run_id IS NOT NULL AS run_found, experiment_name, coalesce(run_name, 'Unknown') AS run_name,
    CASE WHEN isfinite(metrics['test_r2_score']) THEN metrics['test_r2_score'] END AS test_r2,
    CASE WHEN isfinite(metrics['test_rmse']) THEN metrics['test_rmse'] END AS test_rmse,
    CASE WHEN r.run_id IS NOT NULL THEN coalesce(list_transform(
        list_sort(list_filter(map_entries(params), lambda e: e.value IS NOT NULL)),
        lambda e: e.key || '=' || e.value), []) END AS run_params
FROM model_versions v
LEFT JOIN registered_models USING (model_name)
LEFT JOIN training_runs r ON v.run_id = r.run_id
