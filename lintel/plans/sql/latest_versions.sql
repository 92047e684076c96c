WITH heads AS (
    SELECT model_name, max(model_version) AS latest, arg_max(stage, model_version) AS latest_stage,
           max(model_version) FILTER (stage = 'Production') AS live, count(*) FILTER (stage = 'Production') AS n_live
    FROM model_versions
    WHERE stage IN ('None', 'Staging', 'Production')
    GROUP BY model_name
)
SELECT model_name, latest AS latest_version, latest_stage, coalesce(live, latest) AS deploy_version,
       if(live IS NULL, latest_stage, 'Production') AS deploy_stage, coalesce(n_live, 0) AS n_production
FROM registered_models LEFT JOIN heads USING (model_name)
