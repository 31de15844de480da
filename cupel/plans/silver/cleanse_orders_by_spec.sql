SELECT o_custkey, o_orderkey, o_totalprice, o_orderdate,
       coalesce(trim(o_orderstatus, ' '), 'Unknown') || ' '
           || coalesce(lower(trim(o_orderpriority, ' ')), 'Unknown') AS order_state
FROM orders
WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND o_totalprice IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate DESC, o_orderkey DESC) = 1
