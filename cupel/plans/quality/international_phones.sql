WITH spellings AS (
    SELECT lower(name) AS spelling, min(country) AS country
    FROM (SELECT country, unnest(list_append(coalesce(aliases, []), country)) AS name
          FROM known_country)
    GROUP BY spelling
),
numbers AS (
    SELECT customer_id, phone,
           CASE WHEN phone LIKE '00%' THEN '+' || phone[3:]
                WHEN phone LIKE '0%' THEN '+' || k.dial_code || phone[2:]
                ELSE phone END AS number
    FROM prior_silver p
    LEFT JOIN spellings s ON s.spelling = lower(p.country)
    LEFT JOIN known_country k ON k.country = s.country
),
judged AS (
    SELECT *,
           CASE WHEN regexp_full_match(number, '\+[0-9]{8,15}') AND EXISTS (
                    SELECT 1 FROM known_country WHERE starts_with(number, '+' || dial_code)
                ) THEN 'ok'
                WHEN phone = '' THEN 'missing' WHEN number IS NULL THEN 'no_country'
                ELSE 'invalid' END AS status
    FROM numbers
)
SELECT customer_id, CASE WHEN status = 'ok' THEN number END AS international, status FROM judged
