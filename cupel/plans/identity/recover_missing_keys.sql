WITH held AS (
    SELECT customer_id, kind, value
    FROM (
        SELECT customer_id, lower(trim(email, ' ')) AS email,
               regexp_replace(phone, '[^0-9+]', '', 'g') AS phone
        FROM raw_customer
        WHERE customer_id IS NOT NULL
    )
    UNPIVOT (value FOR kind IN (email, phone))
    WHERE value <> ''
),
holders AS (
    SELECT kind, value, count(DISTINCT customer_id) AS customers, min(customer_id) AS customer_id
    FROM held
    GROUP BY kind, value
),
keyless AS (
    SELECT lower(trim(email, ' ')) AS email, regexp_replace(phone, '[^0-9+]', '', 'g') AS phone,
           created_at
    FROM raw_customer
    WHERE customer_id IS NULL
)
SELECT email, phone, created_at,
       CASE WHEN e.customers = 1 THEN e.customer_id
            WHEN p.customers = 1 THEN p.customer_id END AS recovered_id,
       CASE WHEN e.customers = 1 THEN 'email' WHEN p.customers = 1 THEN 'phone'
            WHEN e.customers > 1 OR p.customers > 1 THEN 'ambiguous' ELSE 'none' END AS matched_by
FROM keyless
LEFT JOIN holders e ON e.kind = 'email' AND e.value = email
LEFT JOIN holders p ON p.kind = 'phone' AND p.value = phone
