SELECT * EXCLUDE (padding) REPLACE (
    coalesce(first_name, 'Unknown') AS first_name,
    coalesce(last_name, 'Unknown') AS last_name,
    coalesce(email, 'Unknown') AS email,
    coalesce(address, 'Unknown') AS address,
    coalesce(city, 'Unknown') AS city,
    coalesce(country, 'Unknown') AS country
)
FROM raw_customer
