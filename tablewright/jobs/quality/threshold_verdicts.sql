WITH negative AS (
    SELECT * FROM model_batches WHERE amount < 0
), measured(test_name, failures, warns, errs) AS (
    SELECT 'negative_rows', count(*), count(*) <> 0, count(*) > 1000 FROM negative
    UNION ALL
    SELECT 'negative_total', sum(amount), sum(amount) < 0, sum(amount) < -50000 FROM negative
    UNION ALL
    SELECT 'negative_accounts', count(DISTINCT account_id) AS n, n > 1000000, n > 10 FROM negative
    UNION ALL
    SELECT 'future_total', sum(amount), sum(amount) <> 0, sum(amount) <> 0
    FROM model_batches WHERE year(updated_at) >= 2030
)
SELECT test_name, CAST(failures AS DECIMAL(38, 2)) AS failures,
       coalesce(warns, false) AS should_warn, coalesce(errs, false) AS should_error
FROM measured
