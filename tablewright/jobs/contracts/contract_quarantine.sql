WITH checked AS (
    SELECT seq_no, id,
           CASE WHEN id IS NULL THEN 'not_null'
                WHEN id <= 0 OR amount < 0 THEN 'check'
                WHEN account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts)
                     THEN 'foreign_key' END AS fault
    FROM model_batches
)
SELECT seq_no, id,
       coalesce(fault, CASE row_number() OVER (PARTITION BY id, fault ORDER BY seq_no DESC)
                            WHEN 1 THEN 'accepted' ELSE 'primary_key' END) AS outcome
FROM checked
