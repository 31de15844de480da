WITH customers AS (
    SELECT customer_id,
           max(created_at) AS newest_at,
           max(created_at) FILTER (phone IS NOT NULL) AS kept_at,
           count(*) AS raw_rows,
           count(*) FILTER (created_at IS NULL OR phone IS NULL) AS dropped_rows
    FROM raw_customer
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id, CASE WHEN kept_at IS NULL THEN 'lost' ELSE 'outdated' END AS outcome,
       newest_at, kept_at, raw_rows, dropped_rows
FROM customers
WHERE kept_at IS NULL OR newest_at > kept_at
