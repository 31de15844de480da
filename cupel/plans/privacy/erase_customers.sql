WITH erased AS (
    SELECT DISTINCT customer_id AS erased_id FROM retired_key WHERE reason = 'erased'
),
keys AS (
    SELECT 'raw_customer' AS table_name, customer_id, 1 AS n FROM raw_customer
    UNION ALL SELECT 'customer_feed', customer_id, 1 FROM customer_feed
    UNION ALL SELECT 'prior_silver', customer_id, 1 FROM prior_silver
)
SELECT table_name, count(n) AS rows_before, count(erased_id) AS rows_removed,
       count(DISTINCT erased_id) AS keys_removed, rows_before - rows_removed AS rows_after
FROM unnest(['raw_customer', 'customer_feed', 'prior_silver']) names (table_name)
LEFT JOIN keys USING (table_name)
LEFT JOIN erased ON erased_id = customer_id
GROUP BY table_name
