SELECT CAST(updated_at AS DATE) AS event_day, count(*) AS n_rows,
       count(*) - count(*) FILTER (row_status IN ('placed', 'paid', 'shipped', 'closed', 'returned'))
       AS failures,
       failures <> 0 AS should_warn, 100 * failures > n_rows AS should_error
FROM model_batches
GROUP BY event_day
