WITH busy AS (
    SELECT service, floor(epoch_us(ts) / 300000000)::BIGINT AS period, max(epoch_us(ts)) AS seen
    FROM http_requests
    WHERE status_code IS NOT NULL AND NOT epoch_us(arrived_at) - epoch_us(ts) > 600000000
    GROUP BY ALL
), gaps AS (
    SELECT *, lead(period) OVER (PARTITION BY service ORDER BY period) AS back, max(period) OVER () + 1 AS ending
    FROM busy
)
SELECT service, make_timestamp((period + 1) * 300000000) AS silent_from,
       make_timestamp(coalesce(back, ending) * 300000000) AS silent_until,
       coalesce(back, ending) - period - 1 AS n_windows, make_timestamp(seen) AS last_seen,
       back IS NOT NULL AS recovered
FROM gaps
WHERE coalesce(back, ending) > period + 1
