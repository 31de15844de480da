SELECT customer_id, first_name, last_name, email, phone, address, city, country, created_at,
       padding,
       concat_ws(',',
           CASE WHEN customer_id IS NULL THEN 'customer_id' END,
           CASE WHEN created_at IS NULL THEN 'created_at' END,
           CASE WHEN phone IS NULL THEN 'phone' END
       ) AS missing
FROM raw_customer
WHERE customer_id IS NULL OR created_at IS NULL OR phone IS NULL
