WITH extracts AS (
    SELECT * FROM account_extracts
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_at, account_id ORDER BY seq_no DESC) = 1
), changes AS (
    SELECT *, struct_pack(account_name, plan_code, city, credit_limit) AS state FROM extracts
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY run_at)
), versions AS (
    SELECT *, run_at AS valid_from,
           lead(run_at) OVER (PARTITION BY account_id ORDER BY run_at) AS valid_to
    FROM changes
)
SELECT md5(concat(account_id, '|', strftime(run_at, '%Y-%m-%d %H:%M:%S'))) AS scd_id,
       account_id, account_name, plan_code, city, credit_limit,
       run_at AS scd_updated_at, valid_from, valid_to
FROM versions
