WITH counted(test_name, failures) AS (
    SELECT 'unique_id', count(id) FROM (SELECT id FROM model_batches GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'not_null_id', count(*) FROM model_batches WHERE id IS NULL
    UNION ALL SELECT 'not_null_color', count(*) FROM model_batches WHERE color IS NULL
    UNION ALL SELECT 'accepted_row_status', count(*) FROM model_batches
    WHERE row_status NOT IN ('placed', 'paid', 'shipped', 'closed', 'returned')
    UNION ALL SELECT 'relationships_account_id', count(account_id) FROM model_batches
    WHERE account_id NOT IN (SELECT account_id FROM accounts)
    UNION ALL SELECT 'relationships_color', count(color) FROM model_batches
    WHERE color NOT IN (SELECT color FROM color_codes)
    UNION ALL SELECT 'unique_account_id', count(account_id)
    FROM (SELECT account_id FROM accounts GROUP BY account_id HAVING count(*) > 1)
    UNION ALL SELECT 'unique_email', count(email)
    FROM (SELECT email FROM accounts GROUP BY email HAVING count(*) > 1)
)
SELECT *, failures <> 0 AS should_warn, failures <> 0 AS should_error FROM counted
