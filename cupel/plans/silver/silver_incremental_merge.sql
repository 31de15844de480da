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
    FROM customer_feed
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND phone IS NOT NULL
),
arrived AS (
    SELECT customer_id, email, phone, address, city, country, created_at,
           first_name || ' ' || last_name AS full_name
    FROM cleaned
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY created_at DESC, email, phone, address, city, country, first_name, last_name
    ) = 1
),
applied AS (
    SELECT a.*, CASE WHEN p.customer_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM arrived a LEFT JOIN prior_silver p USING (customer_id)
    WHERE p.customer_id IS NULL OR a.created_at > p.created_at
)
SELECT * FROM applied
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM prior_silver ANTI JOIN applied USING (customer_id)
