WITH cleaned AS (
    SELECT CAST(customer_id AS INTEGER) AS customer_id,
           coalesce(trim(first_name, ' '), 'Unknown') AS first_name,
           coalesce(trim(last_name, ' '), 'Unknown') AS last_name,
           coalesce(lower(trim(email, ' ')), 'Unknown') AS email,
           regexp_replace(phone, '[^0-9+]', '', 'g') AS phone,
           coalesce(trim(address, ' '), 'Unknown') AS address,
           coalesce(trim(city, ' '), 'Unknown') AS city,
           coalesce(trim(country, ' '), 'Unknown') AS country,
           created_at
    FROM raw_customer
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND phone IS NOT NULL
)
SELECT customer_id, email, phone, address, city, country, created_at,
       first_name || ' ' || last_name AS full_name
FROM cleaned
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY created_at DESC, email, phone, address, city, country, first_name, last_name
) = 1
