SELECT customer_id, first_name, last_name, email, phone, address, city, country, created_at
FROM raw_customer
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY created_at DESC, email, phone, address, city, country, first_name, last_name
) = 1
