WITH candidates AS (
    SELECT experiment_name, run_id, start_time, coalesce(model_type, 'Unknown') AS model_type,
           metrics['test_r2_score'] AS m,
           nullif(len(list_filter(map_keys(params), lambda name: starts_with(name, 'final_'))), 0)::INT AS k,
           CASE WHEN isfinite(metrics['cv_r2_std']) THEN metrics['cv_r2_std'] END AS s
    FROM training_runs
    WHERE active AND isfinite(metrics['test_r2_score'])
), survivors AS (
    SELECT *, row_number() OVER (PARTITION BY experiment_name ORDER BY m DESC, run_id) AS run_rank
    FROM candidates
    QUALIFY m >= 0.6 OR max(m) OVER (PARTITION BY experiment_name) < 0.6
), scored AS (
    SELECT *, count(*) OVER own AS n_survivors,
           CASE WHEN count(*) OVER own = 1 THEN 1
                WHEN max(m) OVER own > 0 THEN
                    0.7 * m / max(m) OVER own
                    + coalesce(0.2 * (1 - k / max(k) OVER own), 0)
                    + CASE WHEN s IS NULL THEN 0 WHEN max(s) OVER own = 0 THEN 0.1
                           ELSE 0.1 * (1 - s / max(s) OVER own) END
           END AS score
    FROM survivors
    WINDOW own AS (PARTITION BY experiment_name)
), winners AS (
    SELECT * FROM scored
    QUALIFY row_number() OVER (PARTITION BY experiment_name ORDER BY score DESC, run_rank) = 1
), named AS (
    SELECT *,
        coalesce(nullif(trim(regexp_replace(translate(experiment_name, '/.:', '___'), '_+', '_', 'g'), '_'), ''), 'model')
            AS model_name
    FROM winners
), stored AS (
    SELECT model_name, max(model_version) AS highest, max(model_version) FILTER (stage = 'Production') AS live
    FROM model_versions
    GROUP BY model_name
), numbered AS (
    SELECT *,
           coalesce(highest, 0) + row_number() OVER (PARTITION BY model_name ORDER BY start_time, run_id)
               AS model_version
    FROM named LEFT JOIN stored USING (model_name)
)
SELECT experiment_name, run_id, m AS test_r2, model_name, model_version,
       coalesce(lag(model_version) OVER in_order, live) AS archived_version,
       if(lead(model_version) OVER in_order IS NULL, 'Production', 'Archived') AS final_stage
FROM numbered
WINDOW in_order AS (PARTITION BY model_name ORDER BY model_version)
