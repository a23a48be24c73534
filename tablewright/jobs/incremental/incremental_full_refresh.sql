SELECT 1 AS stage_no, 'view' AS relation_type,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE model_target)) AS column_names,
       count(*) AS n_rows, sum(amount) AS total_amount
FROM model_target
UNION ALL
SELECT 2, 'table', (SELECT string_agg(column_name, ',') FROM (DESCRIBE model_replica)),
       count(*), sum(amount)
FROM model_replica
UNION ALL
SELECT 3, 'table', (SELECT string_agg(column_name, ',') FROM (DESCRIBE model_batches)),
       count(*), sum(amount)
FROM model_batches
