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
refreshed AS (
    SELECT customer_id, email, phone, address, city, country, created_at,
           first_name || ' ' || last_name AS full_name
    FROM cleaned
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY created_at DESC, email, phone, address, city, country, first_name, last_name
    ) = 1
),
compared AS (
    SELECT customer_id, o.created_at AS old_at, n.created_at AS new_at,
           nullif(concat_ws(',',
               CASE WHEN o.email <> n.email THEN 'email' END,
               CASE WHEN o.phone <> n.phone THEN 'phone' END,
               CASE WHEN o.address <> n.address THEN 'address' END,
               CASE WHEN o.city <> n.city THEN 'city' END,
               CASE WHEN o.country <> n.country THEN 'country' END,
               CASE WHEN o.full_name <> n.full_name THEN 'full_name' END
           ), '') AS changed_columns
    FROM prior_silver o FULL JOIN refreshed n USING (customer_id)
)
SELECT customer_id,
       CASE WHEN old_at IS NULL THEN 'added' WHEN new_at IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       changed_columns, old_at, new_at
FROM compared
WHERE old_at IS NULL OR new_at IS NULL OR changed_columns IS NOT NULL
