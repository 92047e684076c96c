WITH actions AS (
    SELECT DISTINCT action_id, acted_at, run_id,
        coalesce(nullif(trim(regexp_replace(translate(model_name, '/.:', '___'), '_+', '_', 'g'), '_'), ''), 'model')
            AS model_name
    FROM registry_actions
    WHERE kind = 'register'
), accepted AS (
    SELECT action_id, row_number() OVER (PARTITION BY model_name ORDER BY acted_at, action_id) AS place,
           coalesce(list_sort(list_transform(list_filter(map_entries(metrics), lambda e: e.value IS NOT NULL),
                                             lambda e: 'metric_' || e.key)), []) AS tag_keys
    FROM actions JOIN training_runs USING (run_id)
), stored AS (
    SELECT model_name, max(model_version) AS highest FROM model_versions GROUP BY model_name
)
SELECT action_id, model_name, run_id, place IS NOT NULL AS registered,
       coalesce(highest, 0) + place AS model_version,
       coalesce(place = 1 AND model_name NOT IN (SELECT model_name FROM registered_models), false) AS creates_model,
       tag_keys
FROM actions LEFT JOIN accepted USING (action_id) LEFT JOIN stored USING (model_name)
