WITH split AS (
    SELECT *,
           CASE WHEN regexp_full_match(',' || record_text, '(,("([^"]|"")*"|[^",\r\n]*))+')
                THEN [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                      FOR field IN regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^",]*)', 1)]
           END AS fields
    FROM csv_records
), headers AS (
    SELECT dataset, file_id, fields AS names FROM split
    WHERE record_no = 0 AND len(list_distinct(fields)) = len(fields)
), parsed AS (
    SELECT * FROM split LEFT JOIN headers USING (dataset, file_id) WHERE record_no <> 0
), listed_colors AS (
    SELECT nullif(fields[list_position(names, 'color')], '') AS color
    FROM parsed WHERE dataset = 'price_lists' AND len(fields) = len(names)
), delivered AS (
    SELECT * FROM model_target UNION ALL BY NAME SELECT * FROM model_batches
), entries AS (
    SELECT * FROM delivered d
    WHERE NOT EXISTS (
        SELECT 1 FROM model_batches later
        WHERE later.id = d.id
          AND (d.run_no IS NULL OR later.run_no > d.run_no))
)
SELECT a.plan_code, coalesce(e.color IN (SELECT color FROM listed_colors), false) AS listed,
       count(*) AS n_rows, count(DISTINCT e.account_id) AS n_accounts, sum(amount) AS total_amount
FROM entries e LEFT JOIN accounts a ON a.account_id = e.account_id
GROUP BY 1, 2
