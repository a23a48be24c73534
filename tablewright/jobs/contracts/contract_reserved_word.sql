SELECT count(*) AS n_rows, count(*) - count(id) AS null_id, count(*) - count(color) AS null_from,
       count(*) FILTER (color <> 'blue') AS failed_check,
       count(id) FILTER (color = 'blue') AS stored_rows, 'id,from,date_day' AS column_names
FROM model_batches
