SELECT id, updated_at, updated_at + INTERVAL 1 HOUR AS plus_default,
       updated_at - INTERVAL 90 MINUTE AS minus_minutes, updated_at + INTERVAL 7 DAY AS plus_days,
       updated_at + INTERVAL 1 MONTH AS plus_month, updated_at - INTERVAL 1 YEAR AS minus_year
FROM model_target
