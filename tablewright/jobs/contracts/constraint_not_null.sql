SELECT seq_no, run_no, 'id' AS column_name FROM model_batches WHERE id IS NULL
UNION ALL SELECT seq_no, run_no, 'account_id' FROM model_batches WHERE account_id IS NULL
UNION ALL SELECT seq_no, run_no, 'color' FROM model_batches WHERE color IS NULL
UNION ALL SELECT seq_no, run_no, 'date_day' FROM model_batches WHERE date_day IS NULL
