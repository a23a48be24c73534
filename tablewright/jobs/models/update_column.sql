SELECT * REPLACE (CASE WHEN amount < 0 THEN 'returned' ELSE row_status END AS row_status,
                  updated_at + INTERVAL 1 HOUR AS updated_at)
FROM model_target
