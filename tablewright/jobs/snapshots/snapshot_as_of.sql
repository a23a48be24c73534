SELECT as_of, plan_code, count(*) AS n_versions, count(DISTINCT account_id) AS n_accounts,
       sum(credit_limit) AS total_credit
FROM generate_series(TIMESTAMP '2024-08-01', TIMESTAMP '2025-04-01', INTERVAL 1 MONTH) m(as_of)
JOIN account_history ON valid_from <= as_of AND (valid_to IS NULL OR valid_to > as_of)
GROUP BY ALL
