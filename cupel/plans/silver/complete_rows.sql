SELECT customer_id, first_name, last_name, email, phone, address, city, country, created_at
FROM raw_customer
WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND phone IS NOT NULL
