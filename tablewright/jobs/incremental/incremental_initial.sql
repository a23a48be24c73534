SELECT seq_no, run_no, id, color, date_day, amount
FROM model_batches
QUALIFY id IS NULL OR run_no = max(run_no) OVER (PARTITION BY id)
