WITH tested AS (
    SELECT *, actual - predicted AS e
    FROM past_predictions
    WHERE split = 'test' AND isfinite(actual) AND isfinite(predicted)
), scores AS (
    SELECT model_name, model_version, count(*) AS n,
           if(min(actual) = max(actual), bool_and(e = 0)::DOUBLE, 1 - avg(e * e) / var_pop(actual)) AS r2,
           if(bool_or(actual = 0), NULL, 100 * avg(abs(e / actual))) AS mape,
           if(min(actual) = max(actual), (min(e) = max(e))::DOUBLE, 1 - var_pop(e) / var_pop(actual))
               AS explained_variance,
           100 * count(*) FILTER (predicted BETWEEN 50000 AND 2000000) / count(*) AS coverage
    FROM tested
    GROUP BY model_name, model_version
)
SELECT *,
       CASE WHEN r2 > 0.9 THEN 'EXCELLENT' WHEN r2 > 0.8 THEN 'GOOD' WHEN r2 > 0.7 THEN 'ACCEPTABLE'
            ELSE 'NEEDS IMPROVEMENT' END AS quality,
       CASE WHEN mape < 10 THEN 'EXCELLENT' WHEN mape < 20 THEN 'GOOD' WHEN mape < 30 THEN 'ACCEPTABLE'
            WHEN mape IS NOT NULL THEN 'POOR' END AS mape_grade,
       if(r2 >= 0.7, ['r2'], []) || if(mape <= 25, ['mape'], []) || if(coverage >= 95, ['coverage'], [])
           AS passed_checks,
       if(r2 >= 0.7, [], ['r2']) || if(mape <= 25, [], ['mape']) || if(coverage >= 95, [], ['coverage'])
           AS failed_checks,
       if(r2 >= 0.7 AND mape <= 25 AND coverage >= 95, 'APPROVE', 'REJECT') AS recommendation
FROM scores
