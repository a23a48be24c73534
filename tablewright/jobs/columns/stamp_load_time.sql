SELECT seq_no, updated_at, TIMESTAMP '2025-04-01 06:30:00' AS loaded_at,
       DATE '2025-04-01' AS load_date
FROM model_batches
