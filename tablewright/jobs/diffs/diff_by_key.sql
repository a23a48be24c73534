WITH t AS (
    SELECT DISTINCT ON (id) *, count(*) OVER (PARTITION BY id) AS n FROM model_target
), r AS (
    SELECT DISTINCT ON (id) *, count(*) OVER (PARTITION BY id) AS n FROM model_replica
), pairs AS (
    SELECT id, coalesce(t.n, 0) AS n_target, coalesce(r.n, 0) AS n_replica, concat_ws(',',
               CASE WHEN t.account_id IS DISTINCT FROM r.account_id THEN 'account_id' END,
               CASE WHEN t.amount IS DISTINCT FROM r.amount THEN 'amount' END,
               CASE WHEN t.color IS DISTINCT FROM r.color THEN 'color' END,
               CASE WHEN t.date_day IS DISTINCT FROM r.date_day THEN 'date_day' END,
               CASE WHEN t.note IS DISTINCT FROM r.note THEN 'note' END,
               CASE WHEN t.qty IS DISTINCT FROM r.qty THEN 'qty' END,
               CASE WHEN t.ref_code IS DISTINCT FROM r.ref_code THEN 'ref_code' END,
               CASE WHEN t.row_status IS DISTINCT FROM r.row_status THEN 'row_status' END,
               CASE WHEN t.updated_at IS DISTINCT FROM r.updated_at THEN 'updated_at' END) AS names
    FROM t FULL JOIN r USING (id)
)
SELECT id,
       CASE WHEN n_replica = 0 THEN 'missing' WHEN n_target = 0 THEN 'extra'
            WHEN n_target + n_replica > 2 THEN 'repeated' WHEN names <> '' THEN 'changed'
       END AS difference,
       n_target, n_replica, CASE WHEN difference = 'changed' THEN names END AS changed_columns
FROM pairs
WHERE id IS NOT NULL AND difference IS NOT NULL
