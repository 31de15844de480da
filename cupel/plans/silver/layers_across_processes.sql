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
silver AS (
    FROM cleaned
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY created_at DESC, email, phone, address, city, country, first_name, last_name
    ) = 1
)
SELECT 'raw.customer' AS table_name,
       count(*) AS row_count,
       count(DISTINCT customer_id) AS distinct_keys,
       coalesce(sum(strlen(
           concat(first_name, last_name, email, phone, address, city, country, padding)
       )), 0)::BIGINT AS text_bytes,
       NULL::VARCHAR AS source_table
FROM raw_customer
UNION ALL
SELECT 'silver.silver_customer',
       count(*),
       count(DISTINCT customer_id),
       coalesce(sum(strlen(
           concat(first_name, ' ', last_name, email, phone, address, city, country)
       )), 0)::BIGINT,
       'raw.customer'
FROM silver
