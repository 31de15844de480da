WITH cleaned AS (
    SELECT row_number() OVER () AS row_no, CAST(customer_id AS VARCHAR) AS customer_id,
           nullif(lower(trim(email, ' ')), '') AS email,
           nullif(regexp_replace(phone, '[^0-9+]', '', 'g'), '') AS phone,
           nullif(trim(city, ' '), '') AS city,
           nullif(trim(country, ' '), '') AS country
    FROM raw_customer
),
cells AS MATERIALIZED (
    SELECT * FROM cleaned UNPIVOT (value FOR name IN (customer_id, email, phone, city, country))
),
together AS (
    SELECT a.name AS determinant, b.name AS dependent, a.value, count(*) AS n
    FROM cells a JOIN cells b USING (row_no)
    GROUP BY a.name, b.name, a.value, b.value
),
per_value AS (
    SELECT determinant, dependent, sum(n) AS n, sum(n) - max(n) AS violating
    FROM together
    GROUP BY determinant, dependent, value
),
names AS (SELECT unnest(['customer_id', 'email', 'phone', 'city', 'country']) AS name)
SELECT determinant, dependent,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(violating), 0) AS BIGINT) AS violations,
       1 - sum(violating) / sum(n) AS strength
FROM (SELECT a.name AS determinant, b.name AS dependent
      FROM names a JOIN names b ON a.name <> b.name)
LEFT JOIN per_value USING (determinant, dependent)
GROUP BY determinant, dependent
