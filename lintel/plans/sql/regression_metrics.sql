WITH usable AS (
    SELECT *, actual - predicted AS e FROM past_predictions WHERE isfinite(actual) AND isfinite(predicted)
)
SELECT model_name, model_version, split, count(*) AS n, count(*) FILTER (actual = 0) AS n_zero,
       avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       if(min(actual) = max(actual), bool_and(e = 0)::DOUBLE, 1 - avg(e * e) / var_pop(actual)) AS r2,
       if(bool_or(actual = 0), NULL, 100 * avg(abs(e / actual))) AS mape,
       max(abs(e)) AS max_error, avg(e) AS mean_error
FROM usable
GROUP BY model_name, model_version, split
