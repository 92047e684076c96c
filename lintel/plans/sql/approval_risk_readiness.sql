WITH heads AS (
    SELECT model_name, max(model_version) AS latest
    FROM model_versions
    WHERE stage IN ('None', 'Staging', 'Production')
    GROUP BY model_name
), actions AS (
    SELECT DISTINCT ON (action_id)
           action_id, model_name, coalesce(model_version, latest) AS model_version,
           decision, actor, acted_at, comments, evaluation
    FROM registry_actions LEFT JOIN heads USING (model_name)
    WHERE kind = 'approval'
), judged AS (
    SELECT *,
           CASE WHEN coalesce(actor, '') = '' THEN 'no_approver'
                WHEN evaluation IS NULL THEN 'no_evaluation'
                WHEN stage IS NULL THEN 'unknown_version'
                WHEN decision IN ('approve', 'reject', 'review') THEN 'accepted'
                ELSE 'bad_decision' END AS outcome
    FROM actions LEFT JOIN model_versions USING (model_name, model_version)
), counted AS (
    SELECT *,
           count(*) FILTER (decision = 'approve')
               OVER (PARTITION BY model_name, model_version ORDER BY acted_at, action_id) AS so_far,
           so_far - (decision = 'approve')::INT AS earlier
    FROM judged
    WHERE outcome = 'accepted'
), accepted AS (
    SELECT *,
           CASE WHEN stage = 'None' AND earlier = 1 THEN 'Staging'
                WHEN stage IN ('None', 'Staging') AND earlier > 0 THEN 'Production' ELSE stage END AS stage_before,
           CASE WHEN stage = 'None' AND so_far = 1 THEN 'Staging'
                WHEN stage IN ('None', 'Staging') AND so_far > 0 THEN 'Production' ELSE stage END AS stage_after
    FROM counted
), scores AS (
    SELECT *,
           CASE WHEN isfinite(evaluation.r2) THEN evaluation.r2 END AS r2,
           CASE WHEN isfinite(evaluation.mape) THEN evaluation.mape END AS mape,
           CASE WHEN isfinite(evaluation.coverage) THEN evaluation.coverage END AS coverage
    FROM accepted
), rated AS (
    SELECT *, if(r2 >= 0.7, 0, 1) + if(mape <= 25, 0, 1) + if(coverage >= 95, 0, 1) AS n_failed,
           CASE WHEN r2 >= 0.8 THEN 2 WHEN r2 >= 0.7 THEN 1 ELSE 0 END
               + CASE WHEN mape <= 15 THEN 2 WHEN mape <= 25 THEN 1 ELSE 0 END
               + if(coverage >= 95, 1, 0) + if(n_failed = 0, 1, 0) AS readiness_score
    FROM scores
)
SELECT action_id, n_failed + (stage_before = 'Production')::INT AS risk_points,
       ['Very Low', 'Low', 'Medium', 'High', 'Critical'][risk_points + 1] AS risk_level,
       readiness_score,
       ['Not Ready', 'Needs Improvement', 'Conditional Approval', 'Ready for Staging', 'Ready for Production',
        'Excellent - Fast Track', 'Outstanding - Immediate Deploy'][readiness_score + 1] AS readiness_level,
       if(r2 > 0.5, (r2 - 0.5) * 100, 0) AS lift
FROM rated
