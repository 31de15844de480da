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
newest AS (
    SELECT * FROM cleaned QUALIFY created_at = max(created_at) OVER (PARTITION BY customer_id)
)
SELECT customer_id, created_at, count(*) AS tied_rows,
       count(DISTINCT (first_name, last_name, email, phone, address, city, country)) AS variants,
       concat_ws(',',
           CASE WHEN count(DISTINCT first_name) > 1 THEN 'first_name' END,
           CASE WHEN count(DISTINCT last_name) > 1 THEN 'last_name' END,
           CASE WHEN count(DISTINCT email) > 1 THEN 'email' END,
           CASE WHEN count(DISTINCT phone) > 1 THEN 'phone' END,
           CASE WHEN count(DISTINCT address) > 1 THEN 'address' END,
           CASE WHEN count(DISTINCT city) > 1 THEN 'city' END,
           CASE WHEN count(DISTINCT country) > 1 THEN 'country' END
       ) AS differing
FROM newest
GROUP BY customer_id, created_at
HAVING variants > 1
