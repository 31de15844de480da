WITH versions AS (
    SELECT customer_id, created_at, min(regexp_replace(phone, '[^0-9+]', '', 'g')) AS phone
    FROM raw_customer
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND phone IS NOT NULL
    GROUP BY customer_id, created_at
),
records AS (
    SELECT DISTINCT record_id, customer_id, created_at,
           regexp_replace(phone, '[^0-9+]', '', 'g') AS phone
    FROM customer_feed
)
SELECT r.record_id, r.customer_id, v.created_at AS version_at, v.phone AS known_phone,
       r.phone <> v.phone AS phone_changed
FROM records r
ASOF LEFT JOIN versions v ON r.customer_id = v.customer_id AND r.created_at >= v.created_at
