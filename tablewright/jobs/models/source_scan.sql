SELECT id, account_id, amount FROM model_target WHERE row_status = 'paid'
