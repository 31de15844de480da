WITH RECURSIVE links AS (
    SELECT customer_id, merged_into
    FROM retired_key
    WHERE reason = 'merged' AND customer_id IS NOT NULL AND merged_into IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY retired_at DESC, merged_into) = 1
),
-- Walking backwards from the survivors never enters a cycle.
resolved (customer_id, survivor_id, hops) AS (
    SELECT customer_id, merged_into, 1
    FROM links
    WHERE merged_into NOT IN (SELECT customer_id FROM links)
    UNION ALL
    SELECT l.customer_id, r.survivor_id, r.hops + 1
    FROM resolved r JOIN links l ON l.merged_into = r.customer_id
),
cleaned AS (
    SELECT coalesce(survivor_id, customer_id) AS customer_id,
           coalesce(trim(first_name, ' '), 'Unknown') AS first_name,
           coalesce(trim(last_name, ' '), 'Unknown') AS last_name,
           coalesce(lower(trim(email, ' ')), 'Unknown') AS email,
           regexp_replace(phone, '[^0-9+]', '', 'g') AS phone,
           coalesce(trim(address, ' '), 'Unknown') AS address,
           coalesce(trim(city, ' '), 'Unknown') AS city,
           coalesce(trim(country, ' '), 'Unknown') AS country,
           created_at
    FROM raw_customer LEFT JOIN resolved USING (customer_id)
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND phone IS NOT NULL
)
SELECT customer_id, email, phone, address, city, country, created_at,
       first_name || ' ' || last_name AS full_name
FROM cleaned
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY created_at DESC, email, phone, address, city, country, first_name, last_name
) = 1
