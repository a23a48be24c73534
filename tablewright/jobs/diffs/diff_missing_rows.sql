SELECT id, color, date_day FROM model_target ANTI JOIN model_replica USING (id, color, date_day)
