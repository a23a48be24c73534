WITH sound AS MATERIALIZED (
    SELECT id, color, amount FROM model_batches WHERE id > 0
    QUALIFY count(*) OVER (PARTITION BY id) = 1
), table0 AS MATERIALIZED (
    SELECT id, color, CAST(amount AS decimal(14,2)) AS amount FROM model_target WHERE id > 0
    QUALIFY count(*) OVER (PARTITION BY id) = 1
), candidate1 AS MATERIALIZED (
    SELECT * FROM table0 UNION ALL SELECT * FROM sound ANTI JOIN table0 USING (id)
), table1 AS MATERIALIZED (
    WITH verdict AS (SELECT count(*) = count(DISTINCT id) FILTER (id > 0) AS ok FROM candidate1)
    SELECT * FROM candidate1 WHERE (SELECT ok FROM verdict)
    UNION ALL SELECT * FROM table0 WHERE NOT (SELECT ok FROM verdict)
), candidate2 AS MATERIALIZED (
    SELECT * FROM table1 UNION ALL SELECT * FROM sound
), table2 AS MATERIALIZED (
    WITH verdict AS (SELECT count(*) = count(DISTINCT id) FILTER (id > 0) AS ok FROM candidate2)
    SELECT * FROM candidate2 WHERE (SELECT ok FROM verdict)
    UNION ALL SELECT * FROM table1 WHERE NOT (SELECT ok FROM verdict)
), candidate3 AS MATERIALIZED (
    SELECT * FROM table2 ANTI JOIN model_batches USING (id)
    UNION ALL SELECT id, color, amount FROM model_batches
), table3 AS MATERIALIZED (
    WITH verdict AS (SELECT count(*) = count(DISTINCT id) FILTER (id > 0) AS ok FROM candidate3)
    SELECT * FROM candidate3 WHERE (SELECT ok FROM verdict)
    UNION ALL SELECT * FROM table2 WHERE NOT (SELECT ok FROM verdict)
), candidate4 AS MATERIALIZED (
    SELECT * FROM table3 ANTI JOIN sound USING (id) UNION ALL SELECT * FROM sound
), table4 AS MATERIALIZED (
    WITH verdict AS (SELECT count(*) = count(DISTINCT id) FILTER (id > 0) AS ok FROM candidate4)
    SELECT * FROM candidate4 WHERE (SELECT ok FROM verdict)
    UNION ALL SELECT * FROM table3 WHERE NOT (SELECT ok FROM verdict)
), candidate5 AS MATERIALIZED (
    SELECT id, color, IF(amount < 0, 0, amount) AS amount FROM table4
), table5 AS MATERIALIZED (
    WITH verdict AS (SELECT count(*) = count(DISTINCT id) FILTER (id > 0) AS ok FROM candidate5)
    SELECT * FROM candidate5 WHERE (SELECT ok FROM verdict)
    UNION ALL SELECT * FROM table4 WHERE NOT (SELECT ok FROM verdict)
), candidate6 AS MATERIALIZED (
    SELECT IF(amount = 0, 0, id) AS id, color, amount FROM table5
), table6 AS MATERIALIZED (
    WITH verdict AS (SELECT count(*) = count(DISTINCT id) FILTER (id > 0) AS ok FROM candidate6)
    SELECT * FROM candidate6 WHERE (SELECT ok FROM verdict)
    UNION ALL SELECT * FROM table5 WHERE NOT (SELECT ok FROM verdict)
), candidates AS (
    SELECT 1 AS write_no, id FROM candidate1
    UNION ALL SELECT 2, id FROM candidate2
    UNION ALL SELECT 3, id FROM candidate3
    UNION ALL SELECT 4, id FROM candidate4
    UNION ALL SELECT 5, id FROM candidate5
    UNION ALL SELECT 6, id FROM candidate6
), results AS (
    SELECT 1 AS write_no, amount FROM table1
    UNION ALL SELECT 2, amount FROM table2
    UNION ALL SELECT 3, amount FROM table3
    UNION ALL SELECT 4, amount FROM table4
    UNION ALL SELECT 5, amount FROM table5
    UNION ALL SELECT 6, amount FROM table6
), ids AS (
    SELECT write_no, id, count(*) AS n FROM candidates GROUP BY ALL
), violations AS (
    SELECT CAST(write_no AS int) AS write_no,
           CAST(coalesce(sum(n) FILTER (id IS NULL), 0) AS bigint) AS null_ids,
           count(id) FILTER (n > 1) AS repeated_ids,
           CAST(coalesce(sum(n) FILTER (id < 1), 0) AS bigint) AS failed_checks
    FROM range(1, 7) writes(write_no) LEFT JOIN ids USING (write_no)
    GROUP BY ALL
)
SELECT *, null_ids + repeated_ids + failed_checks = 0 AS published,
       (SELECT count(*) FROM results r WHERE r.write_no = v.write_no) AS table_rows,
       (SELECT sum(amount) FROM results r WHERE r.write_no = v.write_no) AS table_amount
FROM violations v
