WITH families(spelling, family) AS (
    VALUES ('int', 'integer'), ('bigint', 'integer'), ('integer signed', 'integer'),
           ('integer unsigned', 'integer'), ('string', 'text'), ('varchar', 'text'),
           ('timestamp', 'datetime')
), actual AS (
    SELECT table_schema, table_name, lower(column_name) AS column_name, data_type AS actual_type,
           coalesce(family, lower(data_type)) AS family
    FROM catalog_columns LEFT JOIN families ON spelling = lower(data_type)
    WHERE table_name IN (SELECT model_name FROM contract_columns)
), declared AS (
    SELECT table_schema, table_name, lower(column_name) AS column_name, data_type AS declared_type,
           coalesce(family, lower(data_type)) AS family
    FROM (SELECT DISTINCT table_schema, table_name FROM actual)
    JOIN contract_columns ON model_name = table_name
    LEFT JOIN families ON spelling = lower(data_type)
)
SELECT table_schema, table_name, column_name, 'missing_column' AS problem, declared_type,
       NULL AS actual_type
FROM declared ANTI JOIN actual USING (table_schema, table_name, column_name)
UNION ALL
SELECT table_schema, table_name, column_name, 'extra_column', NULL, actual_type
FROM actual ANTI JOIN declared USING (table_schema, table_name, column_name)
UNION ALL
SELECT table_schema, table_name, column_name,
       CASE WHEN declared_type IS NULL THEN 'untyped' ELSE 'wrong_type' END,
       declared_type, actual_type
FROM actual JOIN declared USING (table_schema, table_name, column_name)
WHERE actual.family IS DISTINCT FROM declared.family
