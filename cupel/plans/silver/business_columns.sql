SELECT customer_id, first_name, last_name, email, phone, address, city, country, created_at
FROM raw_customer
