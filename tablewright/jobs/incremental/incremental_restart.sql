WITH delivered AS (
    SELECT * FROM model_target UNION ALL BY NAME SELECT * FROM model_batches
), entries AS (
    SELECT * FROM delivered d
    WHERE NOT EXISTS (
        SELECT 1 FROM model_batches later
        WHERE later.id = d.id
          AND (d.run_no IS NULL OR later.run_no > d.run_no))
)
SELECT run_no, count(*) AS n_rows, count(*) - count(id) AS n_null_ids, sum(amount) AS total_amount
FROM entries
GROUP BY run_no
