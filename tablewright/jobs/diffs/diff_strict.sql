WITH copies AS (
    SELECT * EXCLUDE (in_target), count(*) FILTER (in_target) AS n_target,
           count(*) FILTER (NOT in_target) AS n_replica
    FROM (SELECT *, true AS in_target FROM model_target UNION ALL SELECT *, false FROM model_replica)
    GROUP BY ALL
)
SELECT * FROM copies WHERE n_target <> n_replica
