SELECT * EXCLUDE (padding) REPLACE (
    CAST(created_at AS TIMESTAMP) AS created_at
)
FROM raw_customer
