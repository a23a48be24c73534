WITH stored AS (
    SELECT *, valid_to IS NULL AND scd_id IN (
        SELECT scd_id FROM staged_changes WHERE change_type = 'update' AND valid_to IS NOT NULL
    ) AS closes
    FROM account_history
), changed AS (
    SELECT account_id, plan_code, scd_updated_at, valid_to IS NULL AND NOT closes AS is_open,
           false AS inserted, closes AS updated
    FROM stored
    UNION ALL
    SELECT account_id, plan_code, scd_updated_at, valid_to IS NULL, true, false
    FROM staged_changes WHERE change_type = 'insert'
), compared AS (
    SELECT c.account_id, c.plan_code, c.is_open,
           coalesce(c.is_open AND a.updated_at > c.scd_updated_at, false) AS outdated
    FROM changed c LEFT JOIN accounts a ON a.account_id = c.account_id
), recorded AS (
    SELECT plan_code, is_open AND NOT outdated AS is_open, false AS inserted, outdated AS updated
    FROM compared
    UNION ALL
    SELECT plan_code, true, true, false FROM accounts a
    WHERE coalesce(
        (SELECT bool_or(outdated) FROM compared c WHERE c.account_id = a.account_id AND c.is_open),
        true)
), effects AS (
    SELECT 'create' AS write_name, true AS inserted, false AS updated, valid_to IS NULL AS is_open
    FROM stored
    UNION ALL SELECT 'change_set', inserted, updated, is_open FROM changed
    UNION ALL SELECT 'snapshot', inserted, updated, is_open FROM recorded
    UNION ALL SELECT 'snapshot_again', false, false, is_open FROM recorded
    UNION ALL SELECT 'update', false, plan_code IS NULL, is_open FROM recorded
)
SELECT write_name, 'SUCCESS' AS write_status,
       count(*) FILTER (inserted) AS rows_inserted, count(*) FILTER (updated) AS rows_updated,
       count(is_open) AS table_rows, count(*) FILTER (is_open) AS open_rows
FROM (VALUES ('create'), ('change_set'), ('snapshot'), ('snapshot_again'), ('update')) w(write_name)
LEFT JOIN effects USING (write_name)
GROUP BY write_name
