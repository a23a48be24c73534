SELECT md5(concat(account_id, '|', color, '|', date_day)) AS row_key,
       count(DISTINCT (account_id, color, date_day)) AS n_combinations, count(*) AS n_rows
FROM model_batches
GROUP BY row_key
HAVING n_combinations > 1
