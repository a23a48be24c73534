SELECT id, account_id, ref_code, color, date_day, row_status, qty, amount, updated_at, note, seq_no
FROM model_batches
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, seq_no DESC) = 1
