WITH delivered AS (
    SELECT * FROM model_target UNION ALL BY NAME SELECT * FROM model_batches
), entries AS (
    SELECT * FROM delivered d
    WHERE NOT EXISTS (
        SELECT 1 FROM model_batches later
        WHERE lower(trim(later.ref_code, ' ')) = lower(trim(d.ref_code, ' '))
          AND (d.run_no IS NULL OR later.run_no > d.run_no))
)
SELECT id, account_id, ref_code, color, date_day, row_status, qty, amount, updated_at, note
FROM entries
