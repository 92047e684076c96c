WITH cells AS (
    SELECT unnest(['med_inc', 'house_age', 'ave_rooms', 'ave_bedrms', 'population',
                   'ave_occup', 'latitude', 'longitude', 'target']) AS column_name,
           unnest([med_inc, house_age, ave_rooms, ave_bedrms, population,
                   ave_occup, latitude, longitude, target]) AS raw
    FROM districts
), numbers AS (
    SELECT column_name, CASE WHEN isfinite(raw) THEN raw END AS x FROM cells
)
SELECT column_name, count(x) AS n, count(*) - count(x) AS n_missing, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM numbers
GROUP BY column_name
