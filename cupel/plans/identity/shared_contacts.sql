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
)
SELECT kind, value, count(DISTINCT customer_id) AS customers, min(customer_id) AS smallest_id,
       max(customer_id) AS largest_id, count(*) AS row_count
FROM held
GROUP BY kind, value
HAVING customers > 1
