WITH heads AS (
    SELECT model_name, coalesce(max(model_version) FILTER (stage = 'Production'), max(model_version)) AS latest
    FROM model_versions
    WHERE stage IN ('None', 'Staging', 'Production')
    GROUP BY model_name
), requests AS (
    SELECT DISTINCT action_id, model_name, coalesce(model_version, latest) AS model_version
    FROM registry_actions LEFT JOIN heads USING (model_name)
    WHERE kind = 'deploy'
), approved AS (
    SELECT DISTINCT model_name, model_version, true AS found
    FROM registry_actions
    WHERE kind = 'approval' AND decision = 'approve' AND actor <> ''
), probed AS (
    SELECT action_id, count(*) AS n,
           100 * sum(if(is_up, 1, 0) + if(prediction IS NULL, 0, 1) + if(latency_ms < 1000, 1, 0)
                     + if(prediction BETWEEN 50000 AND 2000000, 1, 0)) / (4 * count(*)) AS score
    FROM health_probes
    GROUP BY action_id
)
SELECT action_id, model_name, model_version, stage,
       CASE WHEN stage IS NULL THEN 'not_found'
            WHEN stage NOT IN ('Staging', 'Production') THEN 'not_approved' END AS issue,
       issue IS NULL AS passed, coalesce(found, false) AS approval_found,
       if(passed, coalesce(n, 0), NULL) AS n_probes, if(passed, coalesce(score, 0), NULL) AS health_score,
       CASE WHEN health_score = 100 THEN 'excellent' WHEN health_score >= 75 THEN 'good'
            WHEN health_score >= 0 THEN 'needs_attention' END AS verdict
FROM requests
LEFT JOIN model_versions USING (model_name, model_version)
LEFT JOIN approved USING (model_name, model_version)
LEFT JOIN probed USING (action_id)
