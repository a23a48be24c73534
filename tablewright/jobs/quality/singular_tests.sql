WITH counted(test_name, failures) AS (
    SELECT 'order_without_lines', count(*) FROM orders
    WHERE NOT EXISTS (SELECT 1 FROM lineitem WHERE l_orderkey = o_orderkey)
    UNION ALL SELECT 'shipped_before_ordered', count(*)
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey WHERE l_shipdate < o_orderdate
    UNION ALL SELECT 'negative_balance', count(*) FROM customer WHERE c_acctbal < 0
)
SELECT *, failures <> 0 AS should_warn, failures <> 0 AS should_error FROM counted
