WITH instances AS (
    SELECT service, is_up AS state, if(is_up IS NULL, NULL, make_timestamp(epoch_us(ts))) AS known_at
    FROM health_probes
    QUALIFY row_number() OVER (PARTITION BY service, instance_name ORDER BY is_up IS NULL, ts DESC, probe_id DESC) = 1
)
SELECT service, bool_or(state) AS is_up, count(*) FILTER (state) AS n_up, count(*) FILTER (NOT state) AS n_down,
       count(*) FILTER (state IS NULL) AS n_unknown, max(known_at) AS status_at
FROM instances
GROUP BY service
