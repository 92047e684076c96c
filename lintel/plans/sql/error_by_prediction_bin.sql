WITH tested AS (
    SELECT *, actual - predicted AS e
    FROM past_predictions
    WHERE split = 'test' AND isfinite(actual) AND isfinite(predicted)
), ranged AS (
    SELECT *, min(predicted) OVER own AS lo, max(predicted) OVER own AS hi
    FROM tested
    WINDOW own AS (PARTITION BY model_name, model_version)
), binned AS (
    SELECT *, if(lo = hi, 1, least(greatest(ceil((10 * (predicted - lo)) / (hi - lo)), 1), 10))::INT AS bin
    FROM ranged
)
SELECT model_name, model_version, bin, lo + (bin - 1) * (hi - lo) / 10 AS bin_low,
       lo + bin * (hi - lo) / 10 AS bin_high, count(*) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM binned
GROUP BY model_name, model_version, bin, lo, hi
