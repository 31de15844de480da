WITH edits AS (
    SELECT DISTINCT record_id, customer_id, created_at, lower(trim(email, ' ')) AS email,
           regexp_replace(phone, '[^0-9+]', '', 'g') AS phone
    FROM customer_feed
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT record_id, column_name, customer_id, created_at AS changed_at,
       lag(new_value) OVER (
           PARTITION BY customer_id, column_name ORDER BY created_at, record_id
       ) AS old_value,
       new_value
FROM edits UNPIVOT (new_value FOR column_name IN (email, phone))
WHERE new_value <> ''
QUALIFY old_value <> new_value
