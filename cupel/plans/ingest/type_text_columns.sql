WITH texts AS (
    SELECT stage_id, nullif(trim(customer_id, ' '), '') AS k, nullif(trim(created_at, ' '), '') AS t
    FROM staged_customer
)
SELECT stage_id,
       CASE WHEN regexp_full_match(k, '[+-]?[0-9]+') THEN TRY_CAST(k AS INTEGER) END AS customer_id,
       CASE WHEN k IS NULL THEN 'missing' WHEN customer_id IS NOT NULL THEN 'ok'
            WHEN regexp_full_match(k, '[+-]?[0-9]+') THEN 'overflow'
            ELSE 'malformed' END AS key_status,
       CASE WHEN t >= '0001' AND regexp_full_match(
                t, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'
            ) THEN TRY_CAST(t AS TIMESTAMP) END AS created_at,
       CASE WHEN t IS NULL THEN 'missing' WHEN created_at IS NOT NULL THEN 'ok'
            ELSE 'malformed' END AS time_status
FROM texts
