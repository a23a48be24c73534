SELECT DISTINCT seq_no, run_no,
       id, account_id, ref_code, color, date_day, row_status, qty, amount, updated_at, note
FROM model_batches
