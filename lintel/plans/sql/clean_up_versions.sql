WITH ranked AS (
    SELECT *, stage IN ('Production', 'Staging') AS protected,
           row_number() OVER (PARTITION BY model_name, stage IN ('Production', 'Staging')
                              ORDER BY created_at DESC, model_version DESC) AS place
    FROM model_versions
)
SELECT model_name, model_version, stage, if(protected, NULL, place) AS age_rank,
       CASE WHEN protected THEN 'protected' WHEN place <= 5 THEN 'kept' ELSE 'deleted' END AS fate
FROM ranked
