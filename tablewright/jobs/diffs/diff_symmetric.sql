SELECT 'target' AS side, * EXCLUDE (note) FROM model_target ANTI JOIN model_replica
USING (id, account_id, ref_code, color, date_day, row_status, qty, amount, updated_at)
UNION ALL
SELECT 'replica', * EXCLUDE (note) FROM model_replica ANTI JOIN model_target
USING (id, account_id, ref_code, color, date_day, row_status, qty, amount, updated_at)
