SELECT run_no,
       CASE WHEN id IS NULL OR color IS NULL THEN 'not_null'
            WHEN id <= 0 OR qty <= 0 THEN 'check'
            WHEN b.account_id IS NOT NULL AND a.account_id IS NULL THEN 'foreign_key'
            ELSE 'accepted' END AS outcome,
       count(*) AS n_rows, sum(amount) AS total_amount
FROM model_batches b LEFT JOIN accounts a ON a.account_id = b.account_id
GROUP BY ALL
