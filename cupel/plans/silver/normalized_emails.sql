SELECT * EXCLUDE (padding) REPLACE (
    lower(trim(email, ' ')) AS email
)
FROM raw_customer
