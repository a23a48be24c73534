SELECT seq_no, color || '_updated' AS appended, 'o''ref:' || ref_code AS prepended
FROM model_batches
