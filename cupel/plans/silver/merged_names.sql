SELECT customer_id, email, phone, address, city, country, created_at,
       concat_ws(' ', first_name, last_name) AS full_name
FROM raw_customer
