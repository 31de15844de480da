WITH RECURSIVE held AS (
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
linking AS (
    SELECT * FROM (SELECT DISTINCT * FROM held)
    QUALIFY count(*) OVER (PARTITION BY kind, value) <= 20
),
links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM linking a JOIN linking b USING (kind, value)
),
reached (customer_id, other) AS (
    SELECT DISTINCT customer_id, customer_id FROM raw_customer WHERE customer_id IS NOT NULL
    UNION
    SELECT r.customer_id, l.other FROM reached r JOIN links l ON l.one = r.other
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY customer_id
