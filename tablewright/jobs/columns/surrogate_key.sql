SELECT seq_no,
       md5(concat(id, '|', color, '|', date_day, '|', strftime(updated_at, '%Y-%m-%d %H:%M:%S')))
       AS row_key
FROM model_batches
