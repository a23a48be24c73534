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
), swatches AS (
    SELECT *,
           nullif(fields[list_position(names, 'id')], '') AS id,
           nullif(fields[list_position(names, 'color')], '') AS color,
           nullif(fields[list_position(names, 'active')], '') AS active,
           nullif(fields[list_position(names, 'day')], '') AS day,
           nullif(fields[list_position(names, 'seen_at')], '') AS seen_at,
           nullif(fields[list_position(names, 'amount')], '') AS amount,
           nullif(fields[list_position(names, 'code')], '') AS code,
           nullif(fields[list_position(names, 'note')], '') AS note
    FROM parsed WHERE dataset = 'swatches'
), checked AS (
    SELECT *,
           CASE WHEN names IS NULL THEN 'header'
                WHEN len(fields) IS DISTINCT FROM len(names) THEN 'shape'
                WHEN NOT regexp_full_match(id, '-?\d{1,18}') THEN 'id'
                WHEN lower(active) NOT IN ('true', 'false') THEN 'active'
                WHEN day LIKE '0000%'
                  OR day IS DISTINCT FROM strftime(try_strptime(day, '%Y-%m-%d'), '%Y-%m-%d')
                     THEN 'day'
                WHEN seen_at LIKE '0000%'
                  OR seen_at IS DISTINCT FROM CAST(try_strptime(seen_at, '%Y-%m-%d %H:%M:%S') AS TEXT)
                     THEN 'seen_at'
                WHEN NOT regexp_full_match(amount, '-?\d{1,10}(\.\d{1,2})?') THEN 'amount'
           END AS reason
    FROM swatches
)
SELECT TRY_CAST(id AS BIGINT) AS id, color, TRY_CAST(active AS BOOLEAN) AS active,
       TRY_CAST(day AS DATE) AS day, TRY_CAST(seen_at AS TIMESTAMP) AS seen_at,
       TRY_CAST(amount AS DECIMAL(12, 2)) AS amount, code, note
FROM checked WHERE reason IS NULL
