WITH delivered AS (
    SELECT * FROM model_target UNION ALL BY NAME SELECT * FROM model_batches
), marks AS (
    SELECT run_no,
           (SELECT max(updated_at) FROM delivered d WHERE d.run_no IS NULL OR d.run_no < r.run_no)
           AS mark
    FROM (SELECT DISTINCT run_no FROM model_batches) r
), loaded AS (
    SELECT * FROM delivered LEFT JOIN marks USING (run_no)
    WHERE run_no IS NULL OR updated_at > coalesce(mark, TIMESTAMP '-infinity')
)
SELECT id, account_id, ref_code, color, date_day, row_status, qty, amount, updated_at, note
FROM loaded
QUALIFY id IS NULL OR run_no IS NOT DISTINCT FROM max(run_no) OVER (PARTITION BY id)
