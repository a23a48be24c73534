WITH delivered AS (
    SELECT * FROM model_target UNION ALL BY NAME SELECT * FROM model_batches
)
SELECT date_day, row_status, count(*) AS n_rows, sum(amount) AS total_amount
FROM delivered
GROUP BY ALL
