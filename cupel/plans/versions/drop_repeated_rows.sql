SELECT customer_id, first_name, last_name, email, phone, address, city, country, created_at,
       count(*) AS copies
FROM raw_customer
GROUP BY ALL
