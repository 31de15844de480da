SELECT * EXCLUDE (padding) REPLACE (
    CAST(customer_id AS INTEGER) AS customer_id
)
FROM raw_customer
