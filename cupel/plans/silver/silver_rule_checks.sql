WITH breaches AS (
    SELECT customer_id,
           row_number() OVER (PARTITION BY customer_id) > 1 AS unique_key,
           (email || customer_id || phone || address || city || country || created_at
                  || full_name) IS NULL AS no_nulls,
           customer_id NOT BETWEEN -2147483648 AND 2147483647 AS key_fits_32_bits,
           email <> 'Unknown' AND email <> lower(trim(email, ' ')) AS email_normalized,
           regexp_matches(phone, '[^0-9+]') AS phone_normalized,
           address <> trim(address, ' ') OR city <> trim(city, ' ')
               OR country <> trim(country, ' ') AS places_trimmed,
           NOT contains(full_name, ' ') AS name_has_two_parts
    FROM prior_silver
),
broken AS (
    SELECT * FROM breaches
    UNPIVOT (is_broken FOR check_name IN (COLUMNS(* EXCLUDE (customer_id))))
    WHERE is_broken
)
SELECT check_name, count(is_broken) AS violations, min(customer_id) AS first_key
FROM unnest(['unique_key', 'no_nulls', 'key_fits_32_bits', 'email_normalized', 'phone_normalized',
             'places_trimmed', 'name_has_two_parts']) checks (check_name)
LEFT JOIN broken USING (check_name)
GROUP BY check_name
