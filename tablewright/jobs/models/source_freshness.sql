WITH latest AS (
    SELECT 'model_target' AS source_name, count(*) AS n_rows, max(updated_at) AS max_loaded_at
    FROM model_target
    UNION ALL SELECT 'model_batches', count(*), max(updated_at) FROM model_batches
    UNION ALL SELECT 'accounts', count(*), max(updated_at) FROM accounts
), aged AS (
    SELECT *, CAST(floor(epoch(TIMESTAMP '2025-04-01' - max_loaded_at)) AS BIGINT) AS age_seconds
    FROM latest
)
SELECT *,
       CASE WHEN age_seconds <= 43200 THEN 'pass' WHEN age_seconds <= 604800 THEN 'warn'
            ELSE 'error' END AS freshness
FROM aged
