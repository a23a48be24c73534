WITH RECURSIVE removed AS (
    SELECT account_id, 1 AS round_no, parent_id AS missing_id
    FROM accounts WHERE parent_id NOT IN (SELECT account_id FROM accounts)
    UNION ALL
    SELECT a.account_id, r.round_no + 1, r.missing_id
    FROM removed r JOIN accounts a ON a.parent_id = r.account_id
)
SELECT *, (SELECT count(*) FROM model_batches b WHERE b.account_id = r.account_id) AS n_entries
FROM removed r
