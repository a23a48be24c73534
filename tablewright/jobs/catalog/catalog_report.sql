SELECT CAST(NULL AS TEXT) AS table_database, table_schema, table_name,
       CASE table_type WHEN 'BASE TABLE' THEN 'table' WHEN 'VIEW' THEN 'view' ELSE table_type END
       AS table_type,
       CAST(NULL AS TEXT) AS table_comment, CAST(NULL AS TEXT) AS table_owner,
       column_name, CAST(ordinal_position AS int) AS column_index, data_type AS column_type,
       CAST(NULL AS TEXT) AS column_comment
FROM catalog_columns JOIN catalog_relations USING (table_schema, table_name)
WHERE lower(table_schema) NOT IN ('information_schema', 'performance_schema', 'sys')
