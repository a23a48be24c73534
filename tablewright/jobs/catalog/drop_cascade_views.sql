WITH RECURSIVE edges AS (
    SELECT DISTINCT table_schema, unnest(reads_from) AS source, table_name AS reader
    FROM catalog_relations WHERE table_type = 'VIEW'
), paths AS (
    SELECT table_schema, source, reader, [source, reader] AS visited FROM edges WHERE source <> reader
    UNION ALL
    SELECT p.table_schema, p.source, e.reader, list_append(p.visited, e.reader)
    FROM paths p JOIN edges e ON e.table_schema = p.table_schema AND e.source = p.reader
    WHERE NOT list_contains(p.visited, e.reader)
)
SELECT table_schema, source AS table_name, reader AS dependent_view,
       CAST(min(len(visited)) - 1 AS INTEGER) AS depth,
       NOT EXISTS (SELECT 1 FROM catalog_relations r
                   WHERE r.table_schema = p.table_schema AND r.table_name = p.source)
       AS already_missing
FROM paths p
GROUP BY table_schema, source, reader
