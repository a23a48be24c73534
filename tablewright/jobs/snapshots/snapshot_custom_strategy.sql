WITH RECURSIVE extracts AS (
    SELECT * FROM account_extracts
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_at, account_id ORDER BY seq_no DESC) = 1
), changes AS (
    SELECT account_id, credit_limit, run_at FROM extracts
    QUALIFY run_at = min(run_at) OVER (PARTITION BY account_id)
    UNION ALL
    SELECT e.account_id, arg_min(e.credit_limit, e.run_at), min(e.run_at)
    FROM changes c JOIN extracts e ON e.account_id = c.account_id AND e.run_at > c.run_at
    WHERE abs(e.credit_limit - c.credit_limit) > 0.1 * abs(c.credit_limit)
    GROUP BY e.account_id
)
SELECT account_id, credit_limit, run_at AS valid_from,
       lead(run_at) OVER (PARTITION BY account_id ORDER BY run_at) AS valid_to
FROM changes
