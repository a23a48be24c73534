WITH entries AS (
    SELECT * FROM model_target
    UNION ALL BY NAME SELECT * FROM model_batches
    UNION ALL BY NAME SELECT * FROM model_replica
)
SELECT 'qty' AS column_name, 'int' AS type_before, 'bigint' AS type_after, count(qty) AS n_values,
       count(*) FILTER (qty NOT BETWEEN -2147483648 AND 2147483647) AS n_too_wide
FROM entries
UNION ALL
SELECT 'amount', 'decimal(10,2)', 'decimal(14,2)', count(amount),
       count(*) FILTER (abs(amount) >= 100000000)
FROM entries
UNION ALL SELECT 'id', 'bigint', 'bigint', count(id), 0 FROM entries
UNION ALL SELECT 'account_id', 'bigint', 'bigint', count(account_id), 0 FROM entries
UNION ALL SELECT 'ref_code', 'string', 'string', count(ref_code), 0 FROM entries
UNION ALL SELECT 'color', 'string', 'string', count(color), 0 FROM entries
UNION ALL SELECT 'date_day', 'string', 'string', count(date_day), 0 FROM entries
UNION ALL SELECT 'row_status', 'string', 'string', count(row_status), 0 FROM entries
UNION ALL SELECT 'updated_at', 'timestamp_ntz', 'timestamp_ntz', count(updated_at), 0 FROM entries
UNION ALL SELECT 'note', 'string', 'string', count(note), 0 FROM entries
