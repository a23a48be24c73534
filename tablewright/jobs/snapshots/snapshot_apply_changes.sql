SELECT * REPLACE (
    coalesce(valid_to, (SELECT min(c.valid_to) FROM staged_changes c
                        WHERE c.change_type = 'update' AND c.scd_id = h.scd_id)) AS valid_to)
FROM account_history h
UNION ALL BY NAME
SELECT * EXCLUDE (change_type, unique_key) FROM staged_changes WHERE change_type = 'insert'
