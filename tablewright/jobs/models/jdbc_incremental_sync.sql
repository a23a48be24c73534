WITH marks AS (
    SELECT run_at,
           max(max(updated_at)) OVER (ORDER BY run_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS mark
    FROM account_extracts GROUP BY run_at
), sent AS (
    SELECT * FROM account_extracts JOIN marks USING (run_at)
    WHERE run_at = (SELECT min(run_at) FROM marks)
       OR updated_at > coalesce(mark, TIMESTAMP '-infinity')
)
SELECT seq_no, account_id, account_name, plan_code, city, credit_limit, updated_at
FROM sent
QUALIFY account_id IS NULL OR run_at = max(run_at) OVER (PARTITION BY account_id)
