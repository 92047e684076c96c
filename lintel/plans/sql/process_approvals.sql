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
)
SELECT action_id, model_name, model_version, decision, outcome, stage_before, stage_after,
       if(outcome = 'accepted' AND decision = 'reject', coalesce(nullif(comments, ''), 'No reason provided'), NULL)
           AS rejection_reason
FROM judged LEFT JOIN (SELECT action_id, stage_before, stage_after FROM accepted) USING (action_id)
