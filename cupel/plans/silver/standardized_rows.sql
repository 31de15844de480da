SELECT * EXCLUDE (padding) REPLACE (
    CAST(customer_id AS INTEGER) AS customer_id,
    trim(first_name, ' ') AS first_name,
    trim(last_name, ' ') AS last_name,
    trim(address, ' ') AS address,
    trim(city, ' ') AS city,
    trim(country, ' ') AS country,
    lower(trim(email, ' ')) AS email,
    regexp_replace(phone, '[^0-9+]', '', 'g') AS phone
)
FROM raw_customer
