WITH cells AS (
    SELECT column_name, stored,
           CASE column_name WHEN 'email' THEN lower(trim(stored, ' '))
                WHEN 'phone' THEN regexp_replace(stored, '[^0-9+]', '', 'g')
                ELSE trim(stored, ' ') END AS rewritten
    FROM raw_customer
    UNPIVOT (
        stored FOR column_name IN (first_name, last_name, email, phone, address, city, country)
    )
)
SELECT column_name, count(stored) AS non_null,
       count(*) FILTER (stored <> rewritten) AS changed,
       count(*) FILTER (stored <> '' AND rewritten = '') AS emptied,
       count(DISTINCT stored) AS distinct_before,
       count(DISTINCT rewritten) AS distinct_after
FROM unnest(['first_name', 'last_name', 'email', 'phone', 'address', 'city', 'country'])
    names (column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
