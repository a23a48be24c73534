WITH attempts AS (
    SELECT seq_no, sent_at, try_strptime(sent_at, '%Y-%m-%d %H:%M:%S') AS moment FROM model_batches
)
SELECT seq_no, sent_at, CASE WHEN CAST(moment AS TEXT) = sent_at THEN moment END AS parsed_at
FROM attempts
