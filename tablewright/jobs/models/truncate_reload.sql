SELECT * REPLACE (CAST(qty AS BIGINT) AS qty, CAST(amount AS DECIMAL(14, 2)) AS amount)
FROM model_replica
