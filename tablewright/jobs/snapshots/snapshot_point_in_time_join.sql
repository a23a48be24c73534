SELECT b.seq_no, b.account_id, b.updated_at, h.scd_id, h.valid_from, h.plan_code
FROM (SELECT *, row_number() OVER () AS row_no FROM model_batches) b
LEFT JOIN account_history h
       ON h.account_id = b.account_id AND h.valid_from <= b.updated_at
      AND coalesce(h.valid_to, TIMESTAMP 'infinity') > b.updated_at
QUALIFY row_number() OVER (
    PARTITION BY row_no ORDER BY h.valid_from DESC, h.scd_id DESC, h.plan_code DESC NULLS LAST) = 1
