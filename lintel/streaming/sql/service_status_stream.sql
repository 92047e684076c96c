WITH instances AS (
    SELECT service, instance_name, make_timestamp(epoch_us(max(ts))) AS last_probe_at
    FROM health_probes
    GROUP BY service, instance_name
), deciding AS (
    SELECT * FROM health_probes
    WHERE is_up IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY service, instance_name ORDER BY ts DESC, probe_id DESC) = 1
)
SELECT service, instance_name, is_up, make_timestamp(epoch_us(ts)) AS status_at, probe_id, last_probe_at
FROM instances LEFT JOIN deciding USING (service, instance_name)
