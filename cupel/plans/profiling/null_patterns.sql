SELECT coalesce(nullif(concat_ws(',',
           CASE WHEN customer_id IS NULL THEN 'customer_id' END,
           CASE WHEN first_name IS NULL THEN 'first_name' END,
           CASE WHEN last_name IS NULL THEN 'last_name' END,
           CASE WHEN email IS NULL THEN 'email' END,
           CASE WHEN phone IS NULL THEN 'phone' END,
           CASE WHEN address IS NULL THEN 'address' END,
           CASE WHEN city IS NULL THEN 'city' END,
           CASE WHEN country IS NULL THEN 'country' END,
           CASE WHEN created_at IS NULL THEN 'created_at' END
       ), ''), 'none') AS pattern,
       count(*) AS row_count,
       count(*) / (SELECT count(*) FROM raw_customer) AS share,
       bool_or(customer_id IS NULL OR phone IS NULL OR created_at IS NULL) AS dropped
FROM raw_customer
GROUP BY pattern
