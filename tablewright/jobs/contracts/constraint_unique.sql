SELECT account_id, ref_code, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM model_batches
WHERE account_id IS NOT NULL AND ref_code IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
