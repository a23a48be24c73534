SELECT 1 AS stage_no, 'view' AS relation_type, count(*) AS n_rows, sum(amount) AS total_amount,
       1 AS n_relations
FROM model_target
UNION ALL SELECT 2, 'table', count(*), sum(amount), 1 FROM model_replica
UNION ALL SELECT 3, 'table', count(*), sum(amount), 1 FROM model_batches
