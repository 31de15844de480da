SELECT row_number() OVER by_key AS row_id,
       CASE WHEN row_number() OVER by_key % 7 = 0 THEN lag(p.customer_id) OVER by_key
            ELSE p.customer_id END AS customer_id,
       email, phone, address, city, country, created_at, full_name
FROM prior_silver p
WINDOW by_key AS (ORDER BY p.customer_id)
