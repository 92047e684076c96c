WITH counts AS (
    SELECT study, count(*) AS n_trials, count(*) FILTER (objective IS NULL OR isnan(objective)) AS n_unfinished,
           count(*) FILTER (isinf(objective)) AS n_failed, count(*) FILTER (isfinite(objective)) AS n_scored
    FROM tuning_trials
    GROUP BY study
), best AS (
    SELECT study, trial_no AS best_trial_no, objective AS best_score,
        coalesce(list_transform(
            list_sort(list_filter(map_entries(params), lambda e: e.value IS NOT NULL)),
            lambda e: e.key || '=' || e.value), []) AS best_params
    FROM tuning_trials
    WHERE isfinite(objective)
    QUALIFY row_number() OVER (PARTITION BY study ORDER BY objective DESC, trial_no) = 1
)
SELECT * FROM counts LEFT JOIN best USING (study)
