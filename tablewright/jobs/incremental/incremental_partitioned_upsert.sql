WITH delivered AS (
    SELECT * FROM model_target UNION ALL BY NAME SELECT * FROM model_batches
), entries AS (
    SELECT * FROM delivered d
    WHERE NOT EXISTS (
        SELECT 1 FROM model_batches later
        WHERE later.id = d.id
          AND (d.run_no IS NULL OR later.run_no > d.run_no))
), touched_days AS (
    SELECT date_day FROM delivered WHERE run_no IS NOT NULL OR id IN (SELECT id FROM model_batches)
)
SELECT date_day, count(*) AS n_rows, count(DISTINCT id) AS n_ids, sum(amount) AS total_amount,
       EXISTS (SELECT 1 FROM touched_days t WHERE t.date_day IS NOT DISTINCT FROM e.date_day)
       AS touched
FROM entries e
GROUP BY date_day
