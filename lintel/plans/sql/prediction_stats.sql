WITH tested AS (
    SELECT *, actual - predicted AS e
    FROM past_predictions
    WHERE split = 'test' AND isfinite(actual) AND isfinite(predicted)
)
SELECT model_name, model_version, count(*) AS n, avg(predicted) AS pred_mean, stddev_pop(predicted) AS pred_std,
       min(predicted) AS pred_min, max(predicted) AS pred_max,
       avg(e) AS residual_mean, stddev_pop(e) AS residual_std
FROM tested
GROUP BY model_name, model_version
