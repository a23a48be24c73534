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
), cells AS (
    SELECT dataset, unnest(names) AS column_name, nullif(unnest(fields), '') AS value
    FROM parsed WHERE len(fields) = len(names)
    UNION ALL SELECT dataset, unnest(names), NULL FROM headers
), timed AS (
    SELECT *, coalesce(CAST(try_strptime(value, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) AS TEXT), '')
              AS moment
    FROM cells
)
SELECT dataset, column_name,
       CASE WHEN dataset = 'swatches' AND column_name = 'code' THEN 'string'
            WHEN bool_and(regexp_full_match(value, '-?\d{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '-?\d+(\.\d+)?')) THEN 'double'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(value || ' 00:00:00' = moment) THEN 'date'
            WHEN bool_and(moment IN (value, value || ' 00:00:00')) THEN 'timestamp'
            ELSE 'string' END AS column_type,
       count(value) AS n_values
FROM timed
GROUP BY dataset, column_name
