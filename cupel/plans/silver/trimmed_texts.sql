SELECT * EXCLUDE (padding) REPLACE (
    trim(first_name, ' ') AS first_name,
    trim(last_name, ' ') AS last_name,
    trim(address, ' ') AS address,
    trim(city, ' ') AS city,
    trim(country, ' ') AS country
)
FROM raw_customer
