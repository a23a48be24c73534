-- Folding case, accents and sharp s agrees with the Unicode collation on Western European text.
WITH delivered AS (
    SELECT * FROM model_target UNION ALL BY NAME SELECT * FROM model_batches
), entries AS (
    SELECT * FROM delivered d
    WHERE NOT EXISTS (
        SELECT 1 FROM model_batches later
        WHERE later.account_id = d.account_id
          AND replace(lower(strip_accents(later.ref_code)), 'ß', 'ss')
              = replace(lower(strip_accents(d.ref_code)), 'ß', 'ss')
          AND (d.run_no IS NULL OR later.run_no > d.run_no))
)
SELECT id, account_id, ref_code, color, date_day, row_status, qty, amount, updated_at, note
FROM entries
