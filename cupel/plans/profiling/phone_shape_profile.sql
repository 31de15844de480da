SELECT shape, regexp_replace(shape, '[^9+]', '', 'g') AS cleaned_shape, count(*) AS row_count,
       count(DISTINCT customer_id) AS customers, min(phone) AS example
FROM (
    SELECT *, regexp_replace(regexp_replace(phone, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g')
                  AS shape
    FROM raw_customer
    WHERE phone IS NOT NULL
)
GROUP BY shape
