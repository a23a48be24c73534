WITH extracts AS (
    SELECT * FROM account_extracts
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_at, account_id ORDER BY seq_no DESC) = 1
), changes AS (
    SELECT * FROM extracts
    WINDOW earlier AS (PARTITION BY account_id ORDER BY run_at
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 0
         OR (first_value(updated_at) OVER earlier IS NOT NULL
             AND updated_at > max(updated_at) OVER earlier)
), versions AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY account_id ORDER BY run_at) AS valid_to
    FROM changes
    UNION ALL SELECT *, NULL FROM account_extracts WHERE account_id IS NULL
)
SELECT md5(concat(account_id, '|', strftime(updated_at, '%Y-%m-%d %H:%M:%S'))) AS scd_id,
       account_id, account_name, plan_code, city, credit_limit, updated_at,
       updated_at AS scd_updated_at, updated_at AS valid_from, valid_to
FROM versions
