SELECT 'color_day_prefix' AS constraint_name, left(color, 10) AS color_prefix,
       left(date_day, 20) AS day_prefix, count(*) AS n_rows,
       count(DISTINCT (color, date_day)) AS n_full_values
FROM model_target
WHERE color IS NOT NULL AND date_day IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
