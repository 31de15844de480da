SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country'
            ELSE 'all' END AS level,
       country, city, count(*) AS customers,
       count(*) FILTER (has_email) AS with_email,
       count(*) FILTER (has_phone) AS with_phone,
       count(*) FILTER (has_address) AS with_address,
       count(*) FILTER (has_email AND has_phone AND has_address) AS complete,
       complete / nullif(customers, 0) AS complete_share
FROM (
    SELECT country, city, email NOT IN ('', 'Unknown') AS has_email,
           phone NOT IN ('', 'Unknown') AS has_phone, address NOT IN ('', 'Unknown') AS has_address
    FROM prior_silver
)
GROUP BY ROLLUP (country, city)
