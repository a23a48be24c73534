WITH delivered AS (
    SELECT * FROM model_target UNION ALL BY NAME SELECT * FROM model_batches
), lives AS (
    SELECT run_no AS inserted_in,
           (SELECT min(later.run_no) FROM model_batches later
            WHERE later.id = d.id AND (d.run_no IS NULL OR later.run_no > d.run_no)) AS deleted_in
    FROM delivered d
)
SELECT run_no, 'SUCCESS' AS write_status,
       (SELECT count(*) FROM lives WHERE deleted_in = run_no) AS rows_deleted,
       (SELECT count(*) FROM lives WHERE inserted_in = run_no) AS rows_inserted,
       (SELECT count(*) FROM lives
        WHERE (inserted_in IS NULL OR inserted_in <= run_no)
          AND (deleted_in IS NULL OR deleted_in > run_no)) AS table_rows
FROM (SELECT DISTINCT run_no FROM model_batches)
UNION ALL SELECT NULL, 'SUCCESS', 0, 0, count(*) FROM lives WHERE deleted_in IS NULL
