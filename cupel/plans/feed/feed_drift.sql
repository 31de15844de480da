WITH feed_cells AS (
    SELECT CAST(date_trunc('week', arrived_at) AS DATE) AS week_start, column_name,
           lower(trim(stored, ' ')) AS value
    FROM (SELECT DISTINCT * FROM customer_feed)
    UNPIVOT INCLUDE NULLS (
        stored FOR column_name IN (first_name, last_name, email, phone, address, city, country)
    )
),
raw_cells AS (
    SELECT column_name, lower(trim(stored, ' ')) AS value
    FROM raw_customer
    UNPIVOT INCLUDE NULLS (
        stored FOR column_name IN (first_name, last_name, email, phone, address, city, country)
    )
),
weeks AS (
    SELECT week_start, column_name, count(*) AS records,
           count(*) FILTER (value IS NULL) / count(*) AS feed_null_share
    FROM feed_cells
    GROUP BY week_start, column_name
),
baseline AS (
    SELECT column_name, count(*) AS n, count(*) FILTER (value IS NULL) / count(*) AS raw_null_share
    FROM raw_cells
    GROUP BY column_name
),
signed AS (
    SELECT week_start, column_name, value, count(*) / records AS share
    FROM feed_cells JOIN weeks USING (week_start, column_name)
    GROUP BY week_start, column_name, value, records
    UNION ALL
    SELECT week_start, column_name, value, -count(*) / n
    FROM raw_cells JOIN baseline USING (column_name) JOIN weeks USING (column_name)
    GROUP BY week_start, column_name, value, n
),
distances AS (
    SELECT week_start, column_name, sum(abs(difference)) / 2 AS distance
    FROM (SELECT week_start, column_name, sum(share) AS difference FROM signed
          GROUP BY week_start, column_name, value)
    WHERE column_name IN ('city', 'country') AND EXISTS (SELECT 1 FROM baseline)
    GROUP BY week_start, column_name
)
SELECT week_start, column_name, records, feed_null_share, raw_null_share, distance
FROM weeks
LEFT JOIN baseline USING (column_name)
LEFT JOIN distances USING (week_start, column_name)
