SELECT * EXCLUDE (padding) REPLACE (
    regexp_replace(phone, '[^0-9+]', '', 'g') AS phone
)
FROM raw_customer
