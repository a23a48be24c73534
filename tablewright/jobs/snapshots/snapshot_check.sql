SELECT h.* REPLACE (
    CASE WHEN h.valid_to IS NULL AND a.account_id IS NOT NULL
          AND (a.plan_code IS DISTINCT FROM h.plan_code
               OR a.credit_limit IS DISTINCT FROM h.credit_limit)
         THEN TIMESTAMP '2025-04-01' ELSE h.valid_to END AS valid_to)
FROM account_history h LEFT JOIN accounts a ON a.account_id = h.account_id
UNION ALL BY NAME
SELECT * EXCLUDE (email, parent_id),
       md5(concat(account_id, '|', strftime(TIMESTAMP '2025-04-01', '%Y-%m-%d %H:%M:%S'))) AS scd_id,
       TIMESTAMP '2025-04-01' AS scd_updated_at, TIMESTAMP '2025-04-01' AS valid_from
FROM accounts a
WHERE (SELECT coalesce(bool_or(a.plan_code IS DISTINCT FROM h.plan_code
               OR a.credit_limit IS DISTINCT FROM h.credit_limit), count(*) = 0)
       FROM account_history h WHERE h.account_id = a.account_id AND h.valid_to IS NULL)
