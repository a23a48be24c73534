WITH neighbours AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY account_id
                                     ORDER BY valid_from NULLS LAST, valid_to NULLS LAST) AS next_from
    FROM account_history
    WHERE account_id IS NOT NULL
)
SELECT account_id, count(*) AS n_versions,
       count(*) FILTER (valid_to IS NULL) AS n_open,
       count(*) FILTER (valid_from IS NULL) AS n_undated,
       count(*) FILTER (valid_to <= valid_from) AS n_empty,
       count(*) FILTER (coalesce(valid_to, TIMESTAMP 'infinity') > next_from) AS n_overlaps,
       count(*) FILTER (valid_to < next_from) AS n_gaps
FROM neighbours
GROUP BY account_id
HAVING n_open <> 1 OR n_undated > 0 OR n_empty > 0 OR n_overlaps > 0 OR n_gaps > 0
