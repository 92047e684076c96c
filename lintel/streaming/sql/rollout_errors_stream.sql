WITH outcomes AS (
    SELECT row_id, target * 100000 AS outcome FROM districts WHERE isfinite(target * 100000)
), answers AS (
    SELECT model_name, model_version, outcome, outcome - predicted AS e,
           ('0x' || left(md5('route:42:' || row_id), 8))::BIGINT % 100 AS route
    FROM past_predictions LEFT JOIN outcomes USING (row_id)
    WHERE split = 'test' AND isfinite(predicted)
), rollouts AS (
    SELECT *, lag(model_version) OVER (PARTITION BY model_name ORDER BY model_version) AS old_version
    FROM (SELECT DISTINCT model_name, model_version FROM answers)
), stages AS (
    SELECT *, unnest([10, 25, 75, 100]) AS stage_pct FROM rollouts WHERE old_version IS NOT NULL
)
SELECT s.model_name, s.model_version, old_version, stage_pct, if(route < stage_pct, 'new', 'old') AS arm,
       count(outcome) AS n, count(*) - count(outcome) AS n_unmatched,
       avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       if(min(outcome) = max(outcome), bool_and(e = 0)::DOUBLE, 1 - avg(e * e) / var_pop(outcome)) AS r2,
       if(bool_or(outcome = 0), NULL, 100 * avg(abs(e / outcome))) AS mape,
       max(abs(e)) AS max_error, avg(e) AS mean_error
FROM stages s JOIN answers a
  ON a.model_name = s.model_name AND a.model_version = if(route < stage_pct, s.model_version, old_version)
GROUP BY 1, 2, 3, 4, 5
