WITH keys AS (
    SELECT run_at, account_id, count(*) AS n, sum(credit_limit) AS credit
    FROM account_extracts GROUP BY ALL
), attempts AS (
    SELECT run_at,
           CAST(sum(CASE WHEN account_id IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_keys,
           count(account_id) FILTER (n > 1) AS repeated_keys,
           CAST(sum(CASE WHEN account_id <= 0 THEN n ELSE 0 END) AS BIGINT) AS failed_checks,
           null_keys + repeated_keys + failed_checks = 0 AS published,
           {'n': CAST(sum(n) AS BIGINT), 'credit': sum(credit)} AS totals
    FROM keys GROUP BY run_at
), states AS (
    SELECT *, last_value(CASE WHEN published THEN totals END IGNORE NULLS) OVER (ORDER BY run_at)
              AS held
    FROM attempts
)
SELECT * EXCLUDE (totals, held), coalesce(held.n, 0) AS table_rows, held.credit AS table_credit
FROM states
