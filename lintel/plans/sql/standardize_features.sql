WITH assigned AS (
    SELECT row_id,
           CASE WHEN ('0x' || left(md5('split:42:' || row_id), 8))::BIGINT / 4294967296 < 0.2
                THEN 'test' ELSE 'train' END AS split,
           CASE WHEN isfinite(med_inc) THEN med_inc END AS med_inc,
           CASE WHEN isfinite(house_age) THEN house_age END AS house_age,
           CASE WHEN isfinite(ave_rooms) THEN ave_rooms END AS ave_rooms,
           CASE WHEN isfinite(ave_bedrms) THEN ave_bedrms END AS ave_bedrms,
           CASE WHEN isfinite(population) THEN population END AS population,
           CASE WHEN isfinite(ave_occup) THEN ave_occup END AS ave_occup,
           CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
           CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
           CASE WHEN isfinite(target) THEN target END AS target
    FROM districts
), train AS (
    SELECT * FROM assigned WHERE split = 'train'
)
SELECT row_id, split,
       (med_inc - (SELECT avg(med_inc) FROM train))
           / (SELECT if(min(med_inc) = max(med_inc), 1, stddev_pop(med_inc)) FROM train) AS med_inc,
       (house_age - (SELECT avg(house_age) FROM train))
           / (SELECT if(min(house_age) = max(house_age), 1, stddev_pop(house_age)) FROM train) AS house_age,
       (ave_rooms - (SELECT avg(ave_rooms) FROM train))
           / (SELECT if(min(ave_rooms) = max(ave_rooms), 1, stddev_pop(ave_rooms)) FROM train) AS ave_rooms,
       (ave_bedrms - (SELECT avg(ave_bedrms) FROM train))
           / (SELECT if(min(ave_bedrms) = max(ave_bedrms), 1, stddev_pop(ave_bedrms)) FROM train) AS ave_bedrms,
       (population - (SELECT avg(population) FROM train))
           / (SELECT if(min(population) = max(population), 1, stddev_pop(population)) FROM train) AS population,
       (ave_occup - (SELECT avg(ave_occup) FROM train))
           / (SELECT if(min(ave_occup) = max(ave_occup), 1, stddev_pop(ave_occup)) FROM train) AS ave_occup,
       (latitude - (SELECT avg(latitude) FROM train))
           / (SELECT if(min(latitude) = max(latitude), 1, stddev_pop(latitude)) FROM train) AS latitude,
       (longitude - (SELECT avg(longitude) FROM train))
           / (SELECT if(min(longitude) = max(longitude), 1, stddev_pop(longitude)) FROM train) AS longitude,
       target
FROM assigned
