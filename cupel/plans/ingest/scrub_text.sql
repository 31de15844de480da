WITH spaced AS (
    SELECT customer_id, created_at,
           trim(regexp_replace(
               nfc_normalize(COLUMNS(* EXCLUDE (customer_id, created_at, padding))),
               '[\t-\r\x{85}\p{Z}]+', ' ', 'g'
           ), ' ')
    FROM raw_customer
),
scrubbed AS (
    SELECT customer_id, created_at,
           CASE WHEN translate(COLUMNS(* EXCLUDE (customer_id, created_at)), 'AEKLNOUW', 'aeklnouw')
                     NOT IN ('', 'n/a', 'null', 'none', 'unknown', '-', '?')
                THEN COLUMNS(* EXCLUDE (customer_id, created_at)) END
    FROM spaced
)
SELECT customer_id, first_name, last_name, lower(email) AS email,
       CASE WHEN regexp_matches(phone, '[0-9]')
            THEN regexp_replace(phone, '[^0-9+]', '', 'g') END AS phone,
       address, city, country, created_at
FROM scrubbed
