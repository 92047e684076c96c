WITH tested AS (
    SELECT *, actual - predicted AS e
    FROM past_predictions
    WHERE split = 'test' AND isfinite(actual) AND isfinite(predicted)
)
SELECT model_name, model_version,
       (row_number() OVER (PARTITION BY model_name, model_version ORDER BY row_id, predicted, actual))::INT
           AS sample_no,
       row_id, actual, predicted, e AS residual
FROM tested
QUALIFY sample_no <= 100
