WITH delivered AS (
    SELECT * FROM model_target UNION ALL BY NAME SELECT * FROM model_batches
), entries AS (
    SELECT * FROM delivered d
    WHERE NOT EXISTS (
        SELECT 1 FROM model_batches later
        WHERE later.id = d.id
          AND (d.run_no IS NULL OR later.run_no > d.run_no))
)
SELECT account_id, date_day, count(*) AS n_rows, sum(amount) AS total_amount,
       max(amount) AS max_amount
FROM entries
WHERE account_id IS NOT NULL AND date_day IS NOT NULL
GROUP BY ALL
