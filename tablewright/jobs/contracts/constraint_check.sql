SELECT seq_no, id, 'id_positive' AS check_name FROM model_batches WHERE id <= 0
UNION ALL SELECT seq_no, id, 'qty_positive' FROM model_batches WHERE qty < 1
UNION ALL SELECT seq_no, id, 'refund_only_negative' FROM model_batches
WHERE amount < 0 AND row_status <> 'returned'
