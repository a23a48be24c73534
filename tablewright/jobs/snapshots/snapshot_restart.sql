WITH extracts AS (
    SELECT * FROM account_extracts
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_at, account_id ORDER BY seq_no DESC) = 1
), changes AS (
    SELECT *, struct_pack(plan_code, city) AS state FROM extracts
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY run_at)
), versions AS (
    SELECT *, run_at AS valid_from,
           lead(run_at) OVER (PARTITION BY account_id ORDER BY run_at) AS valid_to
    FROM changes
)
SELECT run_at,
       (SELECT count(*) FROM versions WHERE valid_from = r.run_at) AS n_opened,
       (SELECT count(*) FROM versions WHERE valid_to = r.run_at) AS n_closed,
       (SELECT count(DISTINCT account_id) FROM versions WHERE valid_from <= r.run_at) AS n_open
FROM (SELECT DISTINCT run_at FROM account_extracts) r
