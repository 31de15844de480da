WITH cleaned AS (
    SELECT customer_id,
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
),
versions AS (
    SELECT customer_id, created_at, email, phone, address, city, country,
           first_name || ' ' || last_name AS full_name
    FROM cleaned
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, created_at
        ORDER BY email, phone, address, city, country, first_name, last_name
    ) = 1
),
openings AS (
    SELECT * FROM versions
    QUALIFY (email, phone, address, city, country, full_name) IS DISTINCT FROM
            lag((email, phone, address, city, country, full_name))
                OVER (PARTITION BY customer_id ORDER BY created_at)
)
SELECT customer_id, row_number() OVER in_time AS version_no, created_at AS valid_from,
       lead(created_at) OVER in_time AS valid_to, email, phone, address, city, country, full_name
FROM openings
WINDOW in_time AS (PARTITION BY customer_id ORDER BY created_at)
