SELECT * FROM account_history
UNION ALL BY NAME
SELECT * EXCLUDE (change_type, unique_key) FROM staged_changes WHERE change_type = 'insert'
