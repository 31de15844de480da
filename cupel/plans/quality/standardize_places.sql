WITH spellings AS (
    SELECT lower(name) AS spelling, min(country) AS country
    FROM (SELECT country, unnest(list_append(coalesce(aliases, []), country)) AS name
          FROM known_country)
    GROUP BY spelling
),
cities AS (SELECT lower(city) AS spelling, min(city) AS city FROM known_city GROUP BY spelling),
only_countries AS (
    SELECT city, min(country) AS country FROM known_city GROUP BY city HAVING count(*) = 1
)
SELECT customer_id, c.city, coalesce(s.country, o.country) AS country,
       CASE WHEN k.city IS NOT NULL THEN 'consistent'
            WHEN c.city IS NOT NULL AND s.country IS NOT NULL THEN 'conflict'
            WHEN o.country IS NOT NULL THEN 'filled'
            ELSE 'unresolved' END AS status
FROM prior_silver p
LEFT JOIN spellings s ON s.spelling = lower(p.country)
LEFT JOIN cities c ON c.spelling = lower(p.city)
LEFT JOIN known_city k ON k.city = c.city AND k.country = s.country
LEFT JOIN only_countries o ON o.city = c.city
