SELECT 'all_columns' AS comparison,
       (SELECT count(*) FROM model_target) - (SELECT count(*) FROM model_replica)
       AS row_count_difference,
       (SELECT count(*) FROM model_target NATURAL ANTI JOIN model_replica)
       + (SELECT count(*) FROM model_replica NATURAL ANTI JOIN model_target)
       AS num_mismatched
UNION ALL
SELECT 'chosen_columns' AS comparison,
       (SELECT count(*) FROM model_target) - (SELECT count(*) FROM model_replica)
       AS row_count_difference,
       (SELECT count(*) FROM model_target ANTI JOIN model_replica USING (id, color, date_day))
       + (SELECT count(*) FROM model_replica ANTI JOIN model_target USING (id, color, date_day))
       AS num_mismatched
