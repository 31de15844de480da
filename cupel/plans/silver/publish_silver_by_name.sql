WITH versions AS (
    SELECT 2 AS since, customer_id, created_at, phone FROM raw_customer
    UNION ALL
    SELECT 3, customer_id, created_at, phone FROM customer_feed
),
publications AS (FROM (VALUES (1), (2), (3)) numbers (publication_no)),
published AS (
    SELECT 1 AS publication_no, customer_id, created_at FROM prior_silver
    UNION ALL
    SELECT publication_no, customer_id, max(created_at)
    FROM versions JOIN publications ON publication_no >= since
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND phone IS NOT NULL
    GROUP BY publication_no, customer_id
),
measured AS (
    SELECT publication_no, count(customer_id) AS row_count,
           count(DISTINCT customer_id) AS distinct_keys,
           min(created_at) AS oldest_at, max(created_at) AS newest_at
    FROM publications LEFT JOIN published USING (publication_no)
    GROUP BY publication_no
)
SELECT publication_no, unnest(['name', 'files']) AS route, row_count, distinct_keys, oldest_at,
       newest_at
FROM measured
