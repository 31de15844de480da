WITH cleaned AS (
    SELECT customer_id, created_at,
           trim(first_name, ' ') AS first_name,
           trim(last_name, ' ') AS last_name,
           lower(trim(email, ' ')) AS email,
           regexp_replace(phone, '[^0-9+]', '', 'g') AS phone,
           trim(address, ' ') AS address,
           trim(city, ' ') AS city,
           trim(country, ' ') AS country
    FROM raw_customer
    WHERE customer_id IS NOT NULL
),
usable AS (
    SELECT customer_id, created_at,
           CASE WHEN translate(COLUMNS(* EXCLUDE (customer_id, created_at)), 'KNOUW', 'knouw')
                     NOT IN ('', 'unknown')
                THEN COLUMNS(* EXCLUDE (customer_id, created_at)) END
    FROM cleaned
)
SELECT customer_id,
       coalesce(any_value(first_name ORDER BY created_at DESC, first_name), 'Unknown')
           AS first_name,
       coalesce(any_value(last_name ORDER BY created_at DESC, last_name), 'Unknown') AS last_name,
       coalesce(any_value(email ORDER BY created_at DESC, email), 'Unknown') AS email,
       coalesce(any_value(phone ORDER BY created_at DESC, phone), 'Unknown') AS phone,
       coalesce(any_value(address ORDER BY created_at DESC, address), 'Unknown') AS address,
       coalesce(any_value(city ORDER BY created_at DESC, city), 'Unknown') AS city,
       coalesce(any_value(country ORDER BY created_at DESC, country), 'Unknown') AS country,
       min(created_at) AS first_seen,
       max(created_at) AS last_seen
FROM usable
GROUP BY customer_id
