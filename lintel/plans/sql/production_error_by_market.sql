WITH tested AS (
    SELECT *, actual - predicted AS e
    FROM past_predictions
    WHERE split = 'test' AND isfinite(actual) AND isfinite(predicted)
), markets AS (
    SELECT coalesce(market, 'unknown') AS market, count(*) AS n,
           count(DISTINCT (model_name, model_version)) AS n_versions, sqrt(avg(e * e)) AS rmse, avg(e) AS mean_error,
           if(min(actual) = max(actual), bool_and(e = 0)::DOUBLE, 1 - avg(e * e) / var_pop(actual)) AS r2,
           if(bool_or(actual = 0), NULL, 100 * avg(abs(e / actual))) AS mape,
           100 * count(*) FILTER (predicted BETWEEN 50000 AND 2000000) / count(*) AS coverage
    FROM tested
    JOIN model_versions USING (model_name, model_version)
    LEFT JOIN districts USING (row_id)
    WHERE stage = 'Production'
    GROUP BY 1
)
SELECT *, if(r2 >= 0.7 AND mape <= 25 AND coverage >= 95, 'APPROVE', 'REJECT') AS recommendation
FROM markets
