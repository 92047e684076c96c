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
), tallies AS (
    SELECT model_name, model_version, count(*) FILTER (decision = 'approve') AS approvals,
           count(*) FILTER (decision = 'reject') AS rejections,
           last(coalesce(nullif(comments, ''), 'No reason provided') ORDER BY acted_at, action_id)
               FILTER (decision = 'reject') AS reason
    FROM judged
    WHERE outcome = 'accepted'
    GROUP BY model_name, model_version
)
SELECT model_name, model_version, stage AS old_stage,
       CASE WHEN stage = 'None' AND approvals = 1 THEN 'Staging'
            WHEN stage IN ('None', 'Staging') AND approvals > 0 THEN 'Production' ELSE stage END AS new_stage,
       coalesce(approvals, 0) AS n_approved, coalesce(rejections, 0) AS n_rejected,
       if(rejections > 0, 'rejected', tags['approval_status']) AS approval_status,
       if(rejections > 0, reason, tags['rejection_reason']) AS rejection_reason,
       len(list_distinct(coalesce(map_keys(tags), [])
                         || if(rejections > 0, ['approval_status', 'rejection_reason'], [])))::INT AS n_tags
FROM model_versions LEFT JOIN tallies USING (model_name, model_version)
