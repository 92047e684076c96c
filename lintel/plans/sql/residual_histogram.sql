WITH tested AS (
    SELECT *, actual - predicted AS e
    FROM past_predictions
    WHERE split = 'test' AND isfinite(actual) AND isfinite(predicted)
), ranges AS (
    SELECT model_name, model_version, count(*) AS total,
           min(e) - if(min(e) = max(e), 0.5, 0) AS lo, max(e) + if(min(e) = max(e), 0.5, 0) AS hi
    FROM tested
    GROUP BY model_name, model_version
), counts AS (
    SELECT model_name, model_version, least(floor((50 * (e - lo)) / (hi - lo)) + 1, 50)::INT AS bin, count(*) AS filled
    FROM tested JOIN ranges USING (model_name, model_version)
    GROUP BY ALL
), bins AS (
    SELECT *, unnest(range(1, 51))::INT AS bin, (hi - lo) / 50 AS width FROM ranges
)
SELECT model_name, model_version, bin, lo + (bin - 1) * width AS bin_low, lo + bin * width AS bin_high,
       coalesce(filled, 0) AS n, coalesce(filled, 0) / (total * width) AS density
FROM bins LEFT JOIN counts USING (model_name, model_version, bin)
