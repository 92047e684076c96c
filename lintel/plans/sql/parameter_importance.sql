WITH settings AS (
    SELECT study, objective, unnest(map_keys(params)) AS param_name, unnest(map_values(params)) AS setting
    FROM tuning_trials
    WHERE isfinite(objective)
), numbered AS (
    SELECT *,
           if(regexp_full_match(setting, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                  AND isfinite(TRY_CAST(setting AS DOUBLE)),
              TRY_CAST(setting AS DOUBLE), NULL) AS x
    FROM settings
    WHERE setting IS NOT NULL
), assigned AS (
    SELECT *,
           if(count(DISTINCT setting) OVER own > 10 AND count(x) OVER own = count(*) OVER own,
              (10 * (rank() OVER (own ORDER BY x) - 1) // count(*) OVER own)::VARCHAR, setting) AS member_of
    FROM numbered
    WINDOW own AS (PARTITION BY study, param_name)
), centred AS (
    SELECT *, avg(objective) OVER (PARTITION BY study, param_name, member_of) AS group_mean FROM assigned
), effects AS (
    SELECT study, param_name, count(*) AS n, count(DISTINCT member_of)::INT AS n_groups,
           if(min(objective) = max(objective), 0, var_pop(group_mean) / var_pop(objective)) AS effect
    FROM centred
    GROUP BY study, param_name
)
SELECT *, coalesce(effect / nullif(sum(effect) OVER (PARTITION BY study), 0), 0) AS importance
FROM effects
