SELECT customer_id, first_name, last_name, email, phone, address, city, country, created_at
FROM raw_customer
WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND phone IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY created_at DESC,
             coalesce(lower(trim(email, ' ')), 'Unknown'),
             regexp_replace(phone, '[^0-9+]', '', 'g'),
             coalesce(trim(address, ' '), 'Unknown'),
             coalesce(trim(city, ' '), 'Unknown'),
             coalesce(trim(country, ' '), 'Unknown'),
             coalesce(trim(first_name, ' '), 'Unknown'),
             coalesce(trim(last_name, ' '), 'Unknown'),
             first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST, phone,
             address NULLS FIRST, city NULLS FIRST, country NULLS FIRST
) = 1
