WITH delivered AS (
    SELECT * FROM model_target UNION ALL BY NAME SELECT * FROM model_batches
)
SELECT id, account_id, ref_code, color, date_day, row_status, qty, amount, updated_at, note
FROM delivered
