WITH batch AS (
    SELECT id, account_id, ref_code, color, date_day, row_status, qty, amount, updated_at, note
    FROM model_batches b
    WHERE NOT EXISTS (SELECT 1 FROM model_target t WHERE t.id = b.id AND t.row_status = 'closed')
)
SELECT * FROM model_target t WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.id = t.id)
UNION ALL SELECT * FROM batch
