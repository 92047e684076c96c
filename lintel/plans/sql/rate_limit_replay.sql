WITH RECURSIVE hits AS (
    SELECT DISTINCT request_id, client, endpoint, epoch_us(ts) AS micros
    FROM http_requests
    WHERE service = 'api' AND http_method = 'POST' AND status_code IS DISTINCT FROM 422
      AND endpoint IN ('/v1/predict', '/api/v1/predict', '/v1/infer', '/api/v1/infer')
), keyed AS (
    SELECT *, dense_rank() OVER (ORDER BY client, endpoint) AS quota FROM hits
), openings AS (
    SELECT quota, min(micros) AS opened FROM keyed GROUP BY quota
    UNION ALL
    SELECT quota, min(micros) FROM openings JOIN keyed USING (quota) WHERE micros >= opened + 60000000 GROUP BY quota
), numbered AS (
    SELECT request_id, client, endpoint, make_timestamp(opened) AS window_start,
           row_number() OVER (PARTITION BY k.quota, opened ORDER BY micros, request_id) AS hit_no
    FROM keyed k ASOF JOIN openings o ON k.quota = o.quota AND k.micros >= o.opened
)
SELECT *, hit_no > 150 AS limited, if(limited, 429, NULL) AS new_status, if(limited, 60, NULL) AS retry_after
FROM numbered
