SELECT * EXCLUDE (eligible)
FROM (
    SELECT *, customer_id IS NOT NULL AND created_at IS NOT NULL AND phone IS NOT NULL AS eligible
    FROM raw_customer
)
QUALIFY created_at >= TIMESTAMP '2025-01-01'
     OR eligible AND dense_rank() OVER (
            PARTITION BY customer_id, eligible ORDER BY created_at DESC
        ) <= 3
