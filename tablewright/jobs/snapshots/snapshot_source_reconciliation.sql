SELECT scd_id, account_id, 'vanished' AS finding, NULL AS changed_columns
FROM account_history h
WHERE valid_to IS NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = h.account_id)
UNION ALL
SELECT scd_id, account_id, 'silent_change', concat_ws(',',
           CASE WHEN a.account_name IS DISTINCT FROM h.account_name THEN 'account_name' END,
           CASE WHEN a.city IS DISTINCT FROM h.city THEN 'city' END,
           CASE WHEN a.credit_limit IS DISTINCT FROM h.credit_limit THEN 'credit_limit' END,
           CASE WHEN a.plan_code IS DISTINCT FROM h.plan_code THEN 'plan_code' END) AS names
FROM account_history h JOIN accounts a USING (account_id)
WHERE valid_to IS NULL AND names <> '' AND (a.updated_at > h.scd_updated_at) IS NOT TRUE
