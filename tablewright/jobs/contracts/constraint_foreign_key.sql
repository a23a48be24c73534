SELECT account_id, count(*) AS n_rows, min(run_no) AS first_run_no, max(run_no) AS last_run_no
FROM model_batches
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts)
GROUP BY account_id
