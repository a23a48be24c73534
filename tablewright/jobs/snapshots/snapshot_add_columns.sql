SELECT h.* REPLACE (
    CASE WHEN h.valid_to IS NULL AND a.account_id IS NOT NULL
          AND (a.updated_at > h.scd_updated_at)
         THEN a.updated_at ELSE h.valid_to END AS valid_to)
FROM account_history h LEFT JOIN accounts a ON a.account_id = h.account_id
UNION ALL BY NAME
SELECT * EXCLUDE (city, parent_id),
       md5(concat(account_id, '|', strftime(a.updated_at, '%Y-%m-%d %H:%M:%S'))) AS scd_id,
       a.updated_at AS scd_updated_at, a.updated_at AS valid_from
FROM accounts a
WHERE (SELECT coalesce(bool_or(a.updated_at > h.scd_updated_at), count(*) = 0)
       FROM account_history h WHERE h.account_id = a.account_id AND h.valid_to IS NULL)
