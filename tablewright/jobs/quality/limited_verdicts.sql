WITH counted AS (
    SELECT test_name,
           least(most, (SELECT count(color) FROM model_batches
                        WHERE color NOT IN (SELECT color FROM color_codes))) AS failures
    FROM (VALUES ('no_limit', NULL), ('limit_0', 0), ('limit_2', 2), ('limit_500', 500))
         AS limits(test_name, most)
)
SELECT *, failures <> 0 AS should_warn, failures > 2 AS should_error FROM counted
