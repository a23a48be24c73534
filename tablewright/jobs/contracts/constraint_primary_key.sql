SELECT run_no, id, CASE WHEN id IS NULL THEN 'null_key' ELSE 'repeated' END AS problem,
       count(*) AS n_rows
FROM model_batches
GROUP BY run_no, id
HAVING id IS NULL OR count(*) > 1
