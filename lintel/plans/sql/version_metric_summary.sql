WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY model_version DESC) AS recency,
           list_filter(map_keys(tags), lambda name: starts_with(name, 'metric_')) AS metric_tags
    FROM model_versions
), tagged AS (
    SELECT *, unnest(if(len(metric_tags) > 0, metric_tags, ['metric_'])) AS tag FROM ranked
), parsed AS (
    SELECT *,
           if(regexp_full_match(tags[tag], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                  AND isfinite(TRY_CAST(tags[tag] AS DOUBLE)),
              TRY_CAST(tags[tag] AS DOUBLE), NULL) AS metric_value
    FROM tagged
)
SELECT model_name, model_version, substr(tag, 8) AS metric, metric_value,
       if(metric_value IS NULL, tags[tag], NULL) AS value_text, recency, stage, status,
       make_timestamp(epoch_us(created_at)) AS created_at, run_id
FROM parsed
