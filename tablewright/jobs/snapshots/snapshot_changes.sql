SELECT 'update' AS change_type, a.account_id AS unique_key, h.scd_id,
       a.* EXCLUDE (email, parent_id),
       a.updated_at AS scd_updated_at, a.updated_at AS valid_from, a.updated_at AS valid_to
FROM account_history h JOIN accounts a ON a.account_id = h.account_id
WHERE h.valid_to IS NULL AND a.updated_at > h.scd_updated_at
UNION ALL
SELECT 'insert', account_id, md5(concat(account_id, '|', strftime(updated_at, '%Y-%m-%d %H:%M:%S'))),
       * EXCLUDE (email, parent_id), updated_at, updated_at, NULL
FROM accounts a
WHERE (SELECT coalesce(bool_or(a.updated_at > h.scd_updated_at), count(*) = 0)
       FROM account_history h WHERE h.account_id = a.account_id AND h.valid_to IS NULL)
