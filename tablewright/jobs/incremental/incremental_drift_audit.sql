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
), incremental AS (
    SELECT id, max(updated_at) AS latest FROM loaded GROUP BY id
), refreshed AS (
    SELECT id, max(updated_at) AS latest FROM delivered WHERE id IS NOT NULL GROUP BY id
)
SELECT f.id, CASE WHEN i.id IS NULL THEN 'missing' ELSE 'stale' END AS problem,
       i.latest AS incremental_updated_at, f.latest AS full_updated_at
FROM refreshed f LEFT JOIN incremental i ON i.id = f.id
WHERE i.id IS NULL OR i.latest IS DISTINCT FROM f.latest
