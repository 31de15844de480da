WITH judged_orders AS (
    SELECT o_orderkey,
           CASE WHEN o_custkey IS NULL OR o_orderdate IS NULL THEN 'incomplete'
                WHEN o_custkey IN (SELECT c_custkey FROM customer) THEN 'kept'
                ELSE 'orphan' END AS outcome
    FROM orders
),
checked_lines AS (
    SELECT l_orderkey, l_linenumber, l_shipdate,
           CASE WHEN l_linenumber IS NULL OR l_shipdate IS NULL THEN 'incomplete'
                WHEN l_orderkey IN (SELECT o_orderkey FROM judged_orders WHERE outcome = 'kept')
                THEN NULL
                ELSE 'orphan' END AS fault
    FROM lineitem
),
judged AS (
    SELECT 'customer' AS table_name, c_custkey AS key, 'kept' AS outcome FROM customer
    UNION ALL
    SELECT 'orders', o_orderkey, outcome FROM judged_orders
    UNION ALL
    SELECT 'lineitem', l_orderkey,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN row_number() OVER (
                    PARTITION BY fault, l_orderkey, l_linenumber ORDER BY l_shipdate DESC
                ) = 1 THEN 'kept'
                ELSE 'superseded' END
    FROM checked_lines
)
SELECT table_name, outcome, count(*) AS row_count, count(DISTINCT key) AS distinct_keys
FROM judged
GROUP BY ALL
