SELECT customer_id,
       CASE WHEN email IN ('', 'Unknown') THEN 'missing'
            WHEN regexp_full_match(email, '[A-Za-z0-9._+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+')
                THEN 'valid'
            ELSE 'invalid' END AS email_status,
       CASE WHEN phone IN ('', 'Unknown') THEN 'missing'
            WHEN regexp_full_match(phone, '\+?[0-9]{7,15}')
                 AND replace(ltrim(phone, '+'), phone[-1], '') <> '' THEN 'valid'
            ELSE 'invalid' END AS phone_status,
       email_status = 'valid' OR phone_status = 'valid' AS reachable
FROM prior_silver
