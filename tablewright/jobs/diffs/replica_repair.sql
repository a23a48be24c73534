WITH drifted AS (
    SELECT id FROM (SELECT * FROM model_target EXCEPT ALL SELECT * FROM model_replica)
    UNION SELECT id FROM (SELECT * FROM model_replica EXCEPT ALL SELECT * FROM model_target)
)
SELECT id,
       (SELECT count(*) FROM model_replica r WHERE r.id IS NOT DISTINCT FROM d.id) AS rows_deleted,
       (SELECT count(*) FROM model_target t WHERE t.id IS NOT DISTINCT FROM d.id) AS rows_inserted
FROM drifted d
